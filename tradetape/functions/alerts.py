"""Regex patterns and column expressions for parsing a trade alert from an embed's description."""

from functools import reduce
from operator import or_
from string import digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradetape.functions.numbers import strip_commas
from tradetape.schemas import ACTIONS, NUMBER_TYPES

# Phrases that identify a non-trade alert, matched case-insensitively.
NON_TRADE_PHRASES = ("TRANSFER", "CLOSE TOKEN ACCOUNT", "BUY USDC")

# The alert format: each field is the capture group of its pattern's first match.
FIELD_PATTERNS = {
    "wallet_address": r"`([A-Za-z0-9]{25,})`",
    "wallet_alias": r"\*\*([^\n]*?)\*\*",
    "contract_address": r"`([A-Za-z0-9]{25,})`\n\n\[TX\]",
    "ticker": r"🔗 \*\*#([A-Za-z0-9]+)\*\*",
    "amount_sol": r"\*\*([0-9,]++\.?[0-9]*)\*\* \*\*\[SOL\]",
    "amount_usd": r"\(\$([0-9,]+\.[0-9]+)\)",
    "market_cap": r"\*\*MC\*\*: \$([0-9]+\.[0-9]+[KM]?)",
    "sold_percent": r"➖Sold: ([0-9]+)%",
    "pnl": r"📈PnL: \*\*([0-9.+-]+)\*\* SOL",
}

# Extended patterns for the jobs that recover values that ingestion does not parse.
FULL_MARKET_CAP_PATTERN = r"\*\*MC\*\*: \$([0-9]+\.[0-9]+[KMB]?)"
ANY_PNL_PATTERN = r"[📈📉]PnL: \*\*([+-]?[0-9][0-9,]*\.?[0-9]*)\*\* SOL"
TOKEN_AMOUNT_PATTERN = r"\*\*([0-9,]++\.?+[0-9]*+)\*\* \*\*\[(?!SOL\])"
SELL_HEADLINE_PATTERN = r"\A[^A-Za-z0-9]*+SELL "
SUFFIX_EXPONENTS = {"K": "E3", "M": "E6", "B": "E9"}

# (pattern, replacement) pairs that fix known layout deviations: CRLF line endings, a different
# separator between the contract address and its TX link, and an action that is not uppercase.
LAYOUT_REPLACEMENTS = (
    (r"\r\n", "\n"),
    (r"`[^A-Za-z0-9`]*\[TX\]", "`\n\n[TX]"),
    (r"\A([^A-Za-z0-9]*+)[Bb]uy ", "$1BUY "),
    (r"\A([^A-Za-z0-9]*+)[Ss]ell ", "$1SELL "),
)
FULL_WIDTH_DIGITS = "０１２３４５６７８９"


def is_non_trade(upper_text: Column) -> Column:
    """Return whether uppercased text contains a non-trade phrase, even inside a word."""
    return reduce(or_, [upper_text.contains(phrase) for phrase in NON_TRADE_PHRASES])


def action(description: Column) -> Column:
    """Return BUY or SELL if it occurs anywhere in the text, else null. BUY takes precedence."""
    return F.coalesce(*[F.when(description.contains(side), side) for side in ACTIONS])


def extract_field(description: Column, field: str) -> Column:
    """Extract a field's raw text, or an empty string if its pattern does not match."""
    return F.regexp_extract(description, FIELD_PATTERNS[field], 1)


def extract_scaled_market_cap(description: Column) -> Column:
    """Extract the market cap scaled by its K, M or B suffix; null if missing or on overflow."""
    number = F.regexp_extract(description, FULL_MARKET_CAP_PATTERN, 1)
    for suffix, exponent in SUFFIX_EXPONENTS.items():
        number = F.replace(number, F.lit(suffix), F.lit(exponent))
    return number.try_cast(NUMBER_TYPES["market_cap"])


def extract_pnl(description: Column) -> Column:
    """Extract the PnL, allowing either chart emoji and commas; null if missing or on overflow."""
    number = F.regexp_extract(description, ANY_PNL_PATTERN, 1)
    return strip_commas(number).try_cast(NUMBER_TYPES["pnl"])


def extract_token_amount(description: Column) -> Column:
    """Extract the token quantity on the non-SOL side of the swap; null if missing."""
    number = F.regexp_extract(description, TOKEN_AMOUNT_PATTERN, 1)
    return strip_commas(number).try_cast("decimal(28,6)")


def has_sell_headline(description: Column) -> Column:
    """Return whether the alert's first word is SELL, regardless of the remaining text."""
    return description.rlike(SELL_HEADLINE_PATTERN)


def normalize_layout(description: Column) -> Column:
    """Fix known layout deviations and convert full-width digits to ASCII."""
    for pattern, replacement in LAYOUT_REPLACEMENTS:
        description = F.regexp_replace(description, pattern, replacement)
    return F.translate(description, FULL_WIDTH_DIGITS, digits)
