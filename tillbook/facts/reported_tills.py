"""Extract the subset of POS history that a group of reports needs, once for the whole group.

A line and its order can have very different timestamps, so only the table that supplies a report's timestamp (its
``clock``) can be filtered by date. The other table is pruned to the resulting order id ranges and then joined on the
exact ids: when ids are not correlated with time, the ranges match most of the history, which must not be stored and
reshuffled by every report. Each table is materialized as a slice by a job that also collects its id ranges and hot keys.

For long date ranges, writing and reading back the slices costs more than rescanning the source columns.
Each report then reads its subset directly from the source, and only id range and hot key detection is shared.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.facts.pos import (
    apply_product_rule,
    get_indexed_lines,
    join_orders,
    join_stores,
    get_pos_orders,
)
from tillbook.functions.columns import any_of
from tillbook.functions.dates import business_date
from tillbook.operators.frames import union_by_name
from tillbook.operators.key_ranges import key_ranges_by_label
from tillbook.operators.periods import is_within_calendar
from tillbook.operators.skew import hot_values_agg
from tillbook.plans.calendar import Calendar
from tillbook.plans.spec import TILL_MODELS, ProductRule, ReportSpec
from tillbook.sources.dated import ID_RANGE_COLUMNS, DayBoundary
from tillbook.sources.schemas import FOREIGN_KEYS, ORDER_SESSION_FK
from tillbook.sources.tables import Sources

# Ranges covering at most this many ids contain too few orders to justify filtering them with a join.
MAX_UNFILTERED_ORDERS = 1_000_000
# Slices are materialized for up to two months plus the same months of the prior year.
MAX_SLICED_DAYS = 4 * 31
# For longer date ranges, this sample fraction is enough to detect a key that fills half a partition.
SKETCH_FRACTION = 0.05

_TIMESTAMP_SOURCE_TABLES = {"line": "pos_order_line", "order": "pos_order"}
# Models that look up a receipt's store through its session.
_SESSION_MODELS = ("till_stores", "till_users")


def get_reported_pos_lines(
    sources: Sources,
    spec: ReportSpec,
    calendar: Calendar,
    *,
    by_store: bool = False,
    how: str = "inner",
) -> DataFrame:
    """Return a report's POS lines for the calendar's dates, with their order columns and ``business_date``.

    With ``by_store``, ``store`` is added and orders without one do not qualify. With ``how="left"``, lines
    without a qualifying order are kept with a null ``counts``.
    """
    sources = with_pos_slices(sources, {spec: calendar}).where(
        "pos_order_line", F.col("country") == spec.country
    )
    timestamp_table = _TIMESTAMP_SOURCE_TABLES[spec.tills.clock]
    sources = sources.where(timestamp_table, _is_reported(sources, spec, calendar))
    if not sources.is_sliced("pos_order_line"):
        (other_table,) = set(_TIMESTAMP_SOURCE_TABLES.values()) - {timestamp_table}
        sources = sources.where(
            other_table, sources.joins_to(timestamp_table)
        ).with_own_hot_keys(SKETCH_FRACTION)
    if "line_country" in sources["pos_order"].columns:
        sources = sources.where("pos_order", F.col("line_country") == spec.country)
    orders = get_pos_orders(sources, spec.tills.states).selectExpr(
        "*", "true AS counts"
    )
    lines = join_orders(
        get_indexed_lines(sources),
        join_stores(orders, sources) if by_store else orders,
        sources,
        how,
    )
    dated_lines = lines.withColumn(
        "business_date", business_date(f"{spec.tills.clock}_ts", spec.cutoff_hour)
    )
    return apply_product_rule(dated_lines, sources, spec.tills.products)


def with_pos_slices(
    sources: Sources,
    calendars: Mapping[ReportSpec, Calendar],
    *,
    load_times: bool = False,
) -> Sources:
    """Return sources sliced to the lines and orders the reports need; ``loaded_at`` is read only with ``load_times``.

    Slices built for several reports are reused as is by each of them. Orders selected by a join to the lines
    appear once per ``line_country`` they have lines in, so each report shuffles only its own country's orders.

    If any report reads more than ``MAX_SLICED_DAYS`` days, the sources are returned unchanged.
    """
    calendars = {
        spec: calendar
        for spec, calendar in calendars.items()
        if spec.model in TILL_MODELS
    }
    if (
        not calendars
        or sources.is_sliced("pos_order_line")
        or any(map(_exceeds_slice_limit, calendars.values()))
    ):
        return sources
    unused_columns = [] if load_times else ["loaded_at"]
    line_ts_specs = [spec for spec in calendars if spec.tills.clock == "line"]
    order_ts_specs = [spec for spec in calendars if spec.tills.clock == "order"]

    country = F.col("country")
    date_filters = {
        spec: _is_reported(sources, spec, calendar)
        for spec, calendar in calendars.items()
    }
    line_filters = [
        (country == spec.country) & date_filters[spec] for spec in line_ts_specs
    ]
    if order_ts_specs:
        order_sources = sources.where(
            "pos_order", any_of(date_filters[spec] for spec in order_ts_specs)
        )
        if not line_ts_specs:
            sources = order_sources = order_sources.sliced("pos_order", unused_columns)
        order_id_filter = order_sources.joins_to("pos_order")
        line_filters.append(
            country.isin([spec.country for spec in order_ts_specs]) & order_id_filter
        )

    def filter_reported_lines(lines: DataFrame) -> DataFrame:
        in_period = F.lit(True).eqNullSafe(
            any_of(
                (country == spec.country)
                & is_within_calendar("create_date", calendars[spec], spec.cutoff_hour)
                for spec in line_ts_specs
            )
        )
        matched_lines = lines.where(~in_period).join(
            get_pos_orders(order_sources).select("order_id"), "order_id", "left_semi"
        )
        return union_by_name([lines.where(in_period), matched_lines])

    def join_line_countries(orders: DataFrame) -> DataFrame:
        order_countries = sources["pos_order_line"].selectExpr(
            "order_id AS id", "country AS line_country"
        )
        return orders.join(order_countries.distinct(), "id")

    has_product_rule = any(spec.tills.products != ProductRule() for spec in calendars)
    unused_line_columns = (
        [*unused_columns, "id"]
        if has_product_rule
        else [*unused_columns, "id", "product_id"]
    )
    sources = sources.where("pos_order_line", any_of(line_filters))
    sources = sources.sliced(
        "pos_order_line",
        unused_line_columns,
        filter_reported_lines if order_ts_specs else None,
    )
    if not line_ts_specs:
        return sources
    has_wide_ranges = (
        sum(high - low + 1 for low, high in sources.id_ranges("pos_order_line"))
        > MAX_UNFILTERED_ORDERS
    )
    is_multi_country = len({spec.country for spec in calendars}) > 1
    pruned_sources = sources.where("pos_order", sources.joins_to("pos_order_line"))
    return pruned_sources.sliced(
        "pos_order",
        unused_columns,
        join_line_countries if has_wide_ranges or is_multi_country else None,
    )


def build_long_range_pos_views(
    sources: Sources, calendars: Mapping[ReportSpec, Calendar]
) -> dict[ReportSpec, Sources]:
    """Build a view of the lines and orders, with precomputed hot keys, for each report over the slice limit.

    Nothing is materialized. The scans for id ranges and hot keys are shared by all these reports, so each one
    reads its lines and orders only once more. A single report has no scans to share and gets no view.
    """
    calendars = {
        spec: calendar
        for spec, calendar in calendars.items()
        if spec.model in TILL_MODELS and _exceeds_slice_limit(calendar)
    }
    if len(calendars) < 2 or sources.is_sliced("pos_order_line"):
        return {}
    line_filters, order_filters = {}, {}
    for spec, join_filter in _build_join_filters(sources, calendars, "line").items():
        line_filters[spec], order_filters[spec] = (
            _is_reported(sources, spec, calendars[spec]),
            join_filter,
        )
    for spec, join_filter in _build_join_filters(sources, calendars, "order").items():
        line_filters[spec], order_filters[spec] = join_filter, _is_reported(
            sources, spec, calendars[spec]
        )
    line_filters = {
        spec: (F.col("country") == spec.country) & predicate
        for spec, predicate in line_filters.items()
    }

    hot_keys = _find_hot_line_keys(
        sources.where("pos_order_line", any_of(line_filters.values())),
        {spec.country for spec in line_filters},
    )
    if session_model_filters := [
        predicate
        for spec, predicate in order_filters.items()
        if spec.model in _SESSION_MODELS
    ]:
        profiled_sources = sources.where(
            "pos_order", any_of(session_model_filters)
        ).with_own_hot_keys(SKETCH_FRACTION)
        sources = sources.with_hot_keys(
            "pos_order",
            {ORDER_SESSION_FK.column: profiled_sources.hot_keys(ORDER_SESSION_FK)},
        )

    def build_view(spec: ReportSpec) -> Sources:
        view = sources.where("pos_order_line", line_filters[spec]).where(
            "pos_order", order_filters[spec]
        )
        return view.with_rows("pos_order_line", view["pos_order_line"]).with_hot_keys(
            "pos_order_line", hot_keys[spec.country]
        )

    return {spec: build_view(spec) for spec in calendars}


def _build_join_filters(
    sources: Sources, calendars: Mapping[ReportSpec, Calendar], clock: str
) -> dict[ReportSpec, Column]:
    """Build the other table's id range filter for each report dated by ``clock``, in one scan of the timestamp table."""
    calendars = {
        spec: calendar
        for spec, calendar in calendars.items()
        if spec.tills.clock == clock
    }
    if not calendars:
        return {}
    table = _TIMESTAMP_SOURCE_TABLES[clock]
    predicates = []
    labels = []
    for spec, calendar in calendars.items():
        # Reports filter on the line's country, so orders from any country can match.
        country_filter = (
            F.col("country") == spec.country if clock == "line" else F.lit(True)
        )
        predicates.append(country_filter & _is_reported(sources, spec, calendar))
        labels.append(
            F.when(
                country_filter
                & is_within_calendar("create_date", calendar, spec.cutoff_hour),
                spec.name,
            )
        )
    filtered_df = sources.where(table, any_of(predicates))[table]
    id_ranges = key_ranges_by_label(
        filtered_df.select(F.explode(F.array(*labels)), ID_RANGE_COLUMNS[table])
    )
    return {
        spec: sources.with_rows(
            table, filtered_df, id_ranges.get(spec.name, [])
        ).joins_to(table)
        for spec in calendars
    }


def _find_hot_line_keys(
    sources: Sources, countries: set[str]
) -> dict[str, dict[str, list]]:
    """Find the hot values of each foreign key column per country, in one pass over a sample of the lines."""
    fk_columns = [
        foreign_key.column
        for foreign_key in FOREIGN_KEYS
        if foreign_key.table == "pos_order_line"
    ]
    sampled_lines = (
        sources["pos_order_line"]
        .select("country", *fk_columns)
        .sample(SKETCH_FRACTION, seed=0)
    )
    sketches = sampled_lines.groupBy("country").agg(
        *(hot_values_agg(sources.spark, column) for column in fk_columns)
    )
    hot_keys_by_country = {
        country: dict(zip(fk_columns, hot_values))
        for country, *hot_values in sketches.collect()
    }
    return {
        country: hot_keys_by_country.get(country, {column: [] for column in fk_columns})
        for country in countries
    }


def _exceeds_slice_limit(calendar: Calendar) -> bool:
    return (
        sum((end - start).days + 1 for start, end in calendar.ranges())
        > MAX_SLICED_DAYS
    )


def _is_reported(sources: Sources, spec: ReportSpec, calendar: Calendar) -> Column:
    prefilter = sources.near_days(
        _TIMESTAMP_SOURCE_TABLES[spec.tills.clock],
        DayBoundary("create_date", spec.cutoff_hour),
        calendar,
    )
    return prefilter & is_within_calendar("create_date", calendar, spec.cutoff_hour)
