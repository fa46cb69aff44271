"""Wallet rankings and cohort comparisons by period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradetape.functions.numbers import percentage
from tradetape.functions.trades import net_sol, sum_sol, trade_date, trade_week
from tradetape.operators.ordered import (
    OrderedGroups,
    group_size_scan,
    with_row_number,
    row_number,
)
from tradetape.operators.rows import top_n_per_group
from tradetape.operators.skew import lookup_join
from tradetape.reports.positions import position_entries
from tradetape.reports.wallets import attach_alias
from tradetape.workspace import materialize, row_count


def weekly_leaderboard(ledger: DataFrame, places: int = 10) -> DataFrame:
    """Return each week's top wallets by net SOL flow, with their rank in the previous week."""
    weekly = ledger.groupBy(trade_week().alias("week_start"), "wallet_address").agg(
        net_sol().alias("net_sol"), F.count("*").alias("trades")
    )
    sort_keys = [-F.col("net_sol"), F.col("wallet_address")]
    ranked = with_row_number(weekly, "place", sort_keys, ["week_start"])
    previous = ranked.select(
        F.date_add("week_start", 7).alias("week_start"),
        "wallet_address",
        F.col("place").alias("previous_place"),
    )
    top_n = ranked.filter(F.col("place") <= places)
    report = attach_alias(
        top_n.join(previous, ["week_start", "wallet_address"], "left"), ledger
    )
    return report.select(
        "week_start",
        "place",
        "wallet_address",
        "wallet_alias",
        "net_sol",
        "trades",
        "previous_place",
    )


def pnl_persistence(ledger: DataFrame) -> DataFrame:
    """Compute month-to-month wallet transitions between net SOL flow quintiles (1 is best).

    ``next_quintile`` is 0 for wallets with no trades in the following month.
    """
    month = F.trunc(trade_date(), "month")
    monthly = ledger.groupBy(month.alias("month_start"), "wallet_address").agg(
        (-net_sol()).alias("loss")
    )
    quintiles = (
        OrderedGroups.of_result(monthly, ["month_start"], ["loss", "wallet_address"])
        .scan(place=row_number(), field=group_size_scan())
        .rows.withColumn("quintile", F.expr("int(5 * (place - 1) div field) + 1"))
    )
    # Window partitions are small: one row per month for a wallet, at most six rows for a quintile.
    wallet_window = Window.partitionBy("wallet_address").orderBy("month_start")
    is_retained = F.lead("month_start").over(wallet_window) == F.add_months(
        "month_start", 1
    )
    next_quintile = F.when(
        is_retained, F.lead("quintile").over(wallet_window)
    ).otherwise(0)
    quintile_size = F.sum("wallets").over(Window.partitionBy("month_start", "quintile"))
    return (
        quintiles.withColumn("next_quintile", next_quintile)
        .groupBy("month_start", "quintile", "next_quintile")
        .agg(F.count("*").alias("wallets"))
        .filter(F.col("month_start") < ledger.agg(F.max(month)).scalar())
        .withColumn("share", F.col("wallets") / quintile_size)
    )


def wallet_cohorts(ledger: DataFrame) -> DataFrame:
    """Compute weekly active wallets and net SOL flow for cohorts defined by first trade week."""
    weekly = ledger.groupBy("wallet_address", trade_week().alias("week")).agg(
        net_sol().alias("net_sol")
    )
    # Each window partition below has at most one row per week.
    first_week = F.min("week").over(Window.partitionBy("wallet_address"))
    activity = (
        weekly.withColumn("cohort_week", first_week)
        .groupBy("cohort_week", "week")
        .agg(F.count("*").alias("wallets"), sum_sol(F.col("net_sol")).alias("flow"))
    )
    cohort_window = Window.partitionBy("cohort_week").orderBy("week")
    last_week = ledger.agg(F.max(trade_week())).scalar()
    # Fill gaps by extending each active week over the inactive weeks that follow it.
    week_ranges = activity.withColumns(
        {
            "cohort_wallets": F.first("wallets").over(cohort_window),
            "cumulative_net_sol": F.sum("flow").over(cohort_window),
            "until": F.coalesce(
                F.date_sub(F.lead("week").over(cohort_window), 7), last_week
            ),
        }
    )
    is_active = F.col("shown") == F.col("week")
    weeks = F.expr("explode(sequence(week, until, INTERVAL 7 DAYS))")
    return week_ranges.withColumn("shown", weeks).select(
        "cohort_week",
        F.expr("int(datediff(shown, cohort_week) div 7)").alias("weeks_since"),
        "cohort_wallets",
        F.when(is_active, F.col("wallets")).otherwise(0).alias("active_wallets"),
        F.when(is_active, F.col("flow")).otherwise(0).alias("net_sol"),
        "cumulative_net_sol",
    )


def early_buyers(ledger: DataFrame, first: int = 3, min_wallets: int = 10) -> DataFrame:
    """Compute how often each wallet was among a token's ``first`` earliest buyers.

    Only tokens bought by at least ``min_wallets`` wallets are included.
    """
    entries = materialize(position_entries(ledger))
    popular_tokens = (
        entries.groupBy("contract_address")
        .count()
        .filter(F.col("count") >= min_wallets)
    )
    max_tokens = row_count(entries) // max(min_wallets, 1)
    eligible_entries = lookup_join(
        entries, popular_tokens, "contract_address", "semi", max_tokens
    )
    earliest_entries = top_n_per_group(
        entries, ["contract_address"], ["entered_at", "wallet_address"], first, "place"
    )
    early_entry_stats = (
        earliest_entries.join(popular_tokens, "contract_address")
        .groupBy("wallet_address")
        .agg(
            F.count("*").alias("early_entries"), F.sum("net_sol").alias("early_net_sol")
        )
    )
    return (
        eligible_entries.groupBy("wallet_address")
        .agg(F.count("*").alias("contracts_entered"))
        .join(early_entry_stats, "wallet_address", "left")
        .fillna(0)
        .select(
            "wallet_address",
            "contracts_entered",
            "early_entries",
            percentage(F.col("early_entries"), F.col("contracts_entered")).alias(
                "early_rate"
            ),
            "early_net_sol",
        )
    )
