"""Line classification: merchandise or non-merchandise, store or channel, revenue or non-revenue."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.columns import ColumnOrName, any_of, column
from tillbook.rules import CHANNEL, CHANNEL_MARKER, LEDGERS, CategoryList, LedgerRules


def is_non_merchandise(category: ColumnOrName, *category_lists: CategoryList) -> Column:
    """Check whether the category matches any list. Never null: a null category counts as merchandise."""
    category = column(category)
    exact_names = sorted(
        {name for category_list in category_lists for name in category_list.exact}
    )
    substrings = sorted(
        {
            substring
            for category_list in category_lists
            for substring in category_list.contains
        }
    )
    matches = [category.contains(substring) for substring in substrings] + (
        [category.isin(exact_names)] if exact_names else []
    )
    return category.isNotNull() & any_of(matches)


def merchandise_units(units: ColumnOrName, non_merchandise: ColumnOrName) -> Column:
    """Return ``units``, or zero where ``non_merchandise`` is true."""
    return F.when(column(non_merchandise), 0).otherwise(column(units))


def seller_store(label: ColumnOrName) -> Column:
    """Map a POS user's label to a store: ``CHANNEL`` if it has the channel marker, else the upper-cased label."""
    return F.when(column(label).contains(CHANNEL_MARKER), CHANNEL).otherwise(
        F.upper(label)
    )


def section_of(store: ColumnOrName) -> Column:
    """Return ``channel`` for the non-store channel and ``stores`` for any other value, including null."""
    return F.when(column(store) == CHANNEL, "channel").otherwise("stores")


def is_revenue_account(
    account: ColumnOrName, ledgers: Mapping[str, LedgerRules] = LEDGERS
) -> Column:
    """Check whether the account is a revenue account in the row's ``country``."""
    return any_of(
        (F.col("country") == country) & column(account).isin(*rules.accounts)
        for country, rules in ledgers.items()
    )


def is_channel_centre(
    centre: ColumnOrName, ledgers: Mapping[str, LedgerRules] = LEDGERS
) -> Column:
    """Check whether the profit centre is listed as non-store in the row's ``country``."""
    return any_of(
        (F.col("country") == country) & column(centre).isin(*rules.channel_centres)
        for country, rules in ledgers.items()
    )
