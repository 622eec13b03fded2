"""Product models: price elasticity of demand and non-merchandise classification."""

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.facts.pos import get_pos_lines, get_product_categories
from tillbook.functions.classify import is_non_merchandise
from tillbook.operators.frames import sums, cast_to_schema
from tillbook.rules import NON_MERCHANDISE
from tillbook.sources.tables import Sources
from tillbook.storage import checkpoint, resolve_output_folder

# Minimum sum of squared log-price deviations. Below this, prices vary too little to estimate a slope.
MIN_PRICE_VARIATION = 0.001
# Labelled products are split into this many folds, one of which is held out for testing.
NUM_FOLDS = 5
TOKEN_BUCKETS = 1 << 14


def price_elasticity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the elasticity of line quantity with respect to unit price, per country and category.

    Log quantity is regressed on log price with product fixed effects, so that expensive products selling in small
    quantities are not mistaken for a price effect. The slope is computed in one pass from per-product moments.
    """
    sources = Sources(spark, source_dir)
    product_moments_df = (
        get_pos_lines(sources)
        .where("units > 0 AND sales > 0")
        .selectExpr(
            "*", "ln(double(sales) / double(units)) AS x", "ln(double(units)) AS y"
        )
        .groupBy("country", "product_id")
        .agg(
            *sums("line_count"),
            F.expr("regr_sxx(y, x) AS xx"),
            F.expr("regr_sxy(y, x) AS xy"),
        )
    )
    return (
        product_moments_df.join(
            get_product_categories(sources).where("category IS NOT NULL"), "product_id"
        )
        .groupBy("country", "category")
        .agg(
            *sums("line_count"),
            F.expr("count(*) AS products"),
            F.expr(
                f"if(sum(xx) < {MIN_PRICE_VARIATION}, NULL, round(sum(xy) / sum(xx), 6)) AS elasticity"
            ),
        )
    )


def non_merchandise_classifier(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict which products are coupons, cards or bags, primarily to classify uncategorised products.

    Naive Bayes is trained on product name tokens and sales features, using only the ``train`` fold.
    The ``test`` fold is held out for evaluation and the ``score`` fold holds the uncategorised products.
    The model is saved, then reloaded to score all products.
    """
    products_df = checkpoint(_product_tokens(Sources(spark, source_dir)))
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=TOKEN_BUCKETS, binary=True
    )
    train_df = products_df.where("fold = 'train'")
    class_counts = dict(train_df.groupBy("label").count().collect())
    if len(class_counts) < 2:
        # With fewer than two classes, fall back to the Laplace-smoothed class prior.
        prior = (class_counts.get(True, 0) + 1) / (sum(class_counts.values()) + 2)
        scored_df = products_df.withColumn("probability", F.lit(prior))
    else:
        # Integer weights balance the classes and keep all sums exact, regardless of row order.
        class_weights = {
            label: round(max(class_counts.values()) / count)
            for label, count in class_counts.items()
        }
        weighted_df = train_df.selectExpr(
            "tokens",
            "double(label) AS label",
            f"double(if(label, {class_weights[True]}, {class_weights[False]})) AS weight",
        )
        model_path = f"{resolve_output_folder(spark, output_dir)}/non_merchandise_model"
        NaiveBayes(weightCol="weight").fit(
            hashing_tf.transform(weighted_df)
        ).write().overwrite().save(model_path)
        scored_df = NaiveBayesModel.load(model_path).transform(
            hashing_tf.transform(products_df)
        )
        scored_df = scored_df.withColumn(
            "probability", vector_to_array("probability")[1]
        )
    return cast_to_schema(
        scored_df.withColumn("predicted", F.col("probability") >= 0.5),
        "product_id bigint, label boolean, fold string, line_count bigint, probability double, predicted boolean",
    )


def _product_tokens(sources: Sources) -> DataFrame:
    """Return every product with its ``label``, ``fold`` and ``tokens`` (name tokens and sales features)."""
    feature_conditions = {
        "negative": "sales < 0",
        "free": "sales = 0",
        "single": "units = 1",
        "fractional": "units <> floor(units)",
    }
    sales_stats_df = (
        get_pos_lines(sources)
        .groupBy("product_id")
        .agg(
            *sums("line_count"),
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in feature_conditions.items()
            ),
        )
    )
    # Each token encodes the share of matching lines, rounded to quarters, plus "+" if the product has at least 5 lines.
    feature_tokens = ", ".join(
        f"concat('{name}:', int(round(4 * {name} / line_count)), if(line_count >= 5, '+', ''))"
        for name in feature_conditions
    )
    name_tokens = F.regexp_extract_all(
        F.expr("lower(coalesce(name, ''))"), F.lit(r"\p{L}+"), 0
    )
    label = F.when(
        F.isnotnull("categ_name"),
        is_non_merchandise("categ_name", *NON_MERCHANDISE.values()),
    )
    return (
        sources["product_product"]
        .withColumnRenamed("id", "product_id")
        .join(sales_stats_df, "product_id", "left")
        .withColumns(
            {
                "label": label,
                "tokens": F.concat(
                    name_tokens, F.expr(f"array_compact(array({feature_tokens}))")
                ),
            }
        )
        .selectExpr(
            "product_id",
            "label",
            f"nvl2(label, if(product_id % {NUM_FOLDS} = 0, 'test', 'train'), 'score') AS fold",
            "coalesce(line_count, 0) AS line_count",
            "tokens",
        )
    )
