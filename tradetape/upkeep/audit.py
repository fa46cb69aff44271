"""Data quality checks for ledger rows and reconciliation against the message history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetape.operators.skew import full_outer_lookup_join, lookup_join
from tradetape.schemas import ALERT_FIELDS, SOL_TOTAL_TYPE, MAX_TICKER_LENGTH
from tradetape.workspace import materialize, row_count

# Row-level violation conditions. Null values do not fail range checks.
ROW_RULES = {
    "no_message_id": "message_id IS NULL",
    "bad_action": "action NOT IN ('BUY', 'SELL')",
    "amount_not_positive": "amount_sol <= 0",
    "wallet_is_contract": "wallet_address = contract_address",
    "numeric_alias": r"wallet_alias RLIKE r'\A[0-9,.]+\z'",
    "fallback_ticker": f"ticker = left(contract_address, {MAX_TICKER_LENGTH})",
    "buy_with_sell_fields": "action = 'BUY' AND (sold_percent IS NOT NULL OR pnl IS NOT NULL)",
    "sell_with_market_cap": "action = 'SELL' AND market_cap IS NOT NULL",
    "sell_without_pnl": "action = 'SELL' AND pnl IS NULL",
    "percent_out_of_range": "sold_percent <= 0 OR sold_percent > 100",
}
REPEATED_MESSAGE_ID = "repeated_message_id"
COMPARED_COLUMNS = ("timestamp", *ALERT_FIELDS)


def find_rule_violations(ledger: DataFrame) -> DataFrame:
    """Return one row per violation, with the ledger row's ``id``, its wallet and the ``rule``."""
    violated_rules = F.array(
        *[F.when(F.expr(condition), rule) for rule, condition in ROW_RULES.items()]
    )
    row_violations = ledger.select(
        "id", "wallet_address", F.explode(violated_rules).alias("rule")
    )
    with_message_id = ledger.select("id", "wallet_address", "message_id").dropna(
        subset="message_id"
    )
    duplicate_ids = materialize(
        with_message_id.groupBy("message_id").count().filter("count > 1")
    )
    duplicates = lookup_join(
        with_message_id, duplicate_ids, "message_id", "semi", row_count(duplicate_ids)
    )
    return row_violations.filter(F.col("rule").isNotNull()).union(
        duplicates.select("id", "wallet_address", F.lit(REPEATED_MESSAGE_ID))
    )


def summarize_findings(findings: DataFrame) -> DataFrame:
    """Count flagged rows and wallets per rule, including rules with no violations."""
    all_rules = F.explode(F.lit([*ROW_RULES, REPEATED_MESSAGE_ID])).alias("rule")
    return (
        findings.unionByName(findings.sparkSession.range(1).select(all_rules), True)
        .groupBy("rule")
        .agg(
            F.count("id").alias("flagged_rows"),
            F.count_distinct("wallet_address").alias("flagged_wallets"),
        )
    )


def reconcile(ledger: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Compare ledger rows with the trades ``rebuilt`` from the current history, by message id."""
    compared_fields = F.struct(*COMPARED_COLUMNS)
    stored = ledger.filter(F.col("message_id").isNotNull()).select(
        "message_id", F.col("id").alias("ledger_id"), compared_fields.alias("old")
    )
    old, new = F.col("old"), F.col("new")
    differing_fields = F.concat_ws(
        ",", *[F.when(~old[c].eqNullSafe(new[c]), c) for c in COMPARED_COLUMNS]
    )
    status = (
        F.when(old.isNull(), "missing")
        .when(new.isNull(), "ledger_only")
        .when(old == new, "same")
        .otherwise("differs")
    )
    expected = materialize(rebuilt.select("message_id", compared_fields.alias("new")))
    return (
        full_outer_lookup_join(stored, expected, "message_id")
        .withColumn("status", status)
        .select(
            "message_id",
            "ledger_id",
            "status",
            F.when(F.col("status") == "differs", differing_fields).alias(
                "differing_fields"
            ),
            (new["amount_sol"] - old["amount_sol"])
            .cast(SOL_TOTAL_TYPE)
            .alias("sol_difference"),
        )
    )
