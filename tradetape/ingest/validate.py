"""Validate candidate trades and cast the valid ones to the ledger schema."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradetape.functions.numbers import is_zero, plain_number, replace_suffix_with_zeros
from tradetape.operators.rows import with_columns_evaluated_once
from tradetape.schemas import (
    ACTIONS,
    NUMBER_TYPES,
    TEXT_FIELDS,
    MAX_TICKER_LENGTH,
    TRADE_COLUMNS,
)

MALFORMED_NUMBER = "malformed_number"
MISSING_FIELDS = "missing_fields"
OUT_OF_RANGE = "out_of_range"
VALID = "valid"
REJECTION_REASONS = (MALFORMED_NUMBER, MISSING_FIELDS, OUT_OF_RANGE)

# An unparseable market cap is stored as null. Any other unparseable number rejects the trade.
STRICT_NUMERIC_COLUMNS = ("amount_sol", "amount_usd", "sold_percent", "pnl")

MarketCapParser = Callable[[Column], Column]


def padded_market_cap(text: Column) -> Column:
    """Parse a market cap as batch loads do: ``500K`` is 500000, but ``1.5M`` is 1.50."""
    return plain_number(replace_suffix_with_zeros(text))


def unsuffixed_market_cap(text: Column) -> Column:
    """Parse a market cap as the listener does: a value with a suffix becomes null."""
    return plain_number(text)


def scaled_market_cap(text: Column) -> Column:
    """Parse a market cap with correct scaling: ``1.5M`` is 1500000. Intended for new ledgers."""
    exponent = (
        F.when(text.endswith("K"), "E3").when(text.endswith("M"), "E6").otherwise("")
    )
    return F.concat(plain_number(F.regexp_replace(text, r"[KM]\z", "")), exponent)


def validate_trades(
    candidates: DataFrame, market_cap_parser: MarketCapParser = padded_market_cap
) -> DataFrame:
    """Validate every candidate. Bad values never raise, and the raw columns are left unchanged.

    Adds ``verdict``, ``missing_fields`` (set for that verdict only) and ``trade``, a struct of the
    typed values that is null unless the verdict is ``valid``.
    """
    parsers = dict.fromkeys(NUMBER_TYPES, plain_number) | {
        "market_cap": market_cap_parser
    }
    numeric_strings = F.struct(
        *[parse(F.col(name)).alias(name) for name, parse in parsers.items()]
    )
    casts = [
        F.col("_digits")[name].try_cast(dtype).alias(name)
        for name, dtype in NUMBER_TYPES.items()
    ]
    parsed = with_columns_evaluated_once(candidates, {"_digits": numeric_strings})
    parsed = with_columns_evaluated_once(
        parsed, {"_values": F.struct(*casts), "_missing": _missing()}
    )

    has_malformed = _any_column_matches(
        STRICT_NUMERIC_COLUMNS, "{0} <> '' AND _digits.{0} IS NULL"
    )
    has_overflow = _any_column_matches(
        NUMBER_TYPES, "_digits.{0} IS NOT NULL AND _values.{0} IS NULL"
    )
    verdict = (
        F.when(has_malformed, MALFORMED_NUMBER)
        .when(F.col("_missing") != "", MISSING_FIELDS)
        .when(~F.col("action").isin(*ACTIONS) | has_overflow, OUT_OF_RANGE)
        .otherwise(VALID)
    )
    typed_columns = {name: f"_values.{name}" for name in NUMBER_TYPES}
    typed_columns["ticker"] = F.substring("ticker", 1, MAX_TICKER_LENGTH).alias(
        "ticker"
    )
    trade = F.struct(*[typed_columns.get(name, name) for name in TRADE_COLUMNS])
    detail_columns = {
        "missing_fields": F.when(F.col("verdict") == MISSING_FIELDS, F.col("_missing")),
        "trade": F.when(F.col("verdict") == VALID, trade),
    }
    validated = with_columns_evaluated_once(
        with_columns_evaluated_once(parsed, {"verdict": verdict}), detail_columns
    )
    return validated.drop("_digits", "_values", "_missing")


def is_malformed(text: Column) -> Column:
    """Return whether a strict numeric field is non-empty but cannot be parsed as a number."""
    return (text != "") & plain_number(text).isNull()


def select_valid_trades(
    validated: DataFrame, *extra_columns: str | Column
) -> DataFrame:
    """Select the typed trade fields of the valid candidates, plus any ``extra_columns``."""
    return validated.filter(F.col("verdict") == VALID).select("trade.*", *extra_columns)


def _any_column_matches(column_names: Iterable[str], condition_template: str) -> Column:
    return F.expr(
        " OR ".join(f"({condition_template.format(name)})" for name in column_names)
    )


def _missing() -> Column:
    """Return the comma-separated names of the required fields that are null, empty or zero."""
    presence_checks = {
        "message_id": F.col("message_id") != 0,
        **{name: F.col(name) != "" for name in TEXT_FIELDS},
        "amount_sol": ~is_zero(F.col("_digits.amount_sol")),
        "timestamp": F.col("timestamp").isNotNull(),
    }
    missing_names = [
        F.when(is_present, None).otherwise(name)
        for name, is_present in presence_checks.items()
    ]
    return F.concat_ws(",", *missing_names)
