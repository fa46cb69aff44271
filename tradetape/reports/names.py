"""Reports on wallet alias history and on aliases and tickers shared by multiple addresses."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetape.functions.trades import TRADE_SORT_KEY
from tradetape.operators.ordered import (
    LAST,
    SUM,
    OrderedGroups,
    before,
    group_size_scan,
    row_number,
    so_far,
)
from tradetape.workspace import materialize

NAME_COLUMNS_BY_KIND = {
    "alias": ("wallet_alias", "wallet_address"),
    "ticker": ("ticker", "contract_address"),
}


def alias_history(ledger: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of wallet aliases; current versions have a null ``valid_to``."""
    trades = ledger.select("wallet_address", *TRADE_SORT_KEY, "wallet_alias")
    is_renamed = ~F.col("wallet_alias").eqNullSafe(F.col("alias_before"))
    versions = materialize(
        OrderedGroups.of(trades, ["wallet_address"], TRADE_SORT_KEY)
        .scan(alias_before=before(LAST, F.col("wallet_alias")))
        .scan(version=so_far(SUM, is_renamed.cast("int")))
        .rows.groupBy("wallet_address", "version", "wallet_alias")
        .agg(F.min("timestamp").alias("valid_from"), F.count("*").alias("trades"))
    )
    end_times = versions.selectExpr(
        "wallet_address", "version - 1 AS version", "valid_from AS valid_to"
    )
    return versions.join(end_times, ["wallet_address", "version"], "left").select(
        "wallet_address", "version", "wallet_alias", "valid_from", "valid_to", "trades"
    )


def ambiguous_names(ledger: DataFrame) -> DataFrame:
    """Find aliases and tickers shared by multiple addresses, ranking the addresses by first use.

    Matching ignores surrounding spaces and ASCII case. Other look-alike names remain distinct.
    """
    name_structs = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.translate(F.trim(name_col), ascii_uppercase, ascii_lowercase).alias(
                "name"
            ),
            F.col(address_col).alias("address"),
        )
        for kind, (name_col, address_col) in NAME_COLUMNS_BY_KIND.items()
    ]
    usage_by_address = (
        ledger.select("timestamp", F.inline(F.array(*name_structs)))
        .filter(F.col("name") != "")
        .groupBy("kind", "name", "address")
        .agg(F.count("*").alias("trades"), F.min("timestamp").alias("first_seen"))
    )
    return (
        OrderedGroups.of_result(
            usage_by_address, ["kind", "name"], ["first_seen", "address"]
        )
        .scan(addresses=group_size_scan(), use_order=row_number())
        .rows.filter(F.col("addresses") > 1)
    )
