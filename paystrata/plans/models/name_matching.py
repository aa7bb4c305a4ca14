"""Match payments with a missing or unknown account to registered clients.

Many clients share a name, so a name alone is not enough. A *match key* (the ``clue`` column)
combines it with other attributes from a client's registration or known payments. The
highest-priority rule with any candidates is used, and the candidate with the most occurrences of
that key is selected. Candidates are aggregated to one per match key before the join, so a common
name never causes a many-to-many join between payments and clients.

A frequently used unknown account is either a client's second account or belongs to an unregistered
person with the same name. Its payments are matched only if enough of them satisfy a strong match
rule, such as the same card company and terminal.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    inline_outer,
    lit,
    lower,
    md5,
    min_by,
    struct,
    unhex,
    when,
)

from paystrata.functions.amounts import sum_columns
from paystrata.functions.rules import has_gps_fix
from paystrata.functions.text import normalize_name
from paystrata.operators.lookup import Lookup
from paystrata.operators.spelling import best_within_one_edit
from paystrata.schemas import POSITION_COLUMNS
from paystrata.sources.archive import read_archive_payments
from paystrata.sources.records import filter_has_account
from paystrata.sources.register import get_current_holders, read_registrations
from paystrata.workspace import materialize

# Match rules in priority order, with the fields that must match in addition to the name.
MATCH_RULES = {
    "account_spelling": ("account",),
    "card_and_terminal": ("card", "terminal"),
    "card_and_city": ("card", "city"),
    "city": ("city",),
    "card": ("card",),
}

# An unknown account is left unmatched if it has enough payments but too few strong matches.
_STRONG_MATCH_RULES = ("account_spelling", "card_and_terminal")
_MIN_EVIDENCE_COUNT = 3
_MIN_STRONG_MATCH_SHARE = 0.25

_USAGE_COLUMNS = ("cuentacorriente", "tarjeta", "ciudad", *POSITION_COLUMNS)
_HOLDER_COLUMNS = ("holder_id", "holder_account", "holder_name")
_CONFIDENCE_COLUMNS = ("n_candidates", "confidence")


def match_clients(payments: DataFrame, holders: DataFrame) -> DataFrame:
    """Return one row per payment without a registered account, with its likeliest holder, if any.

    ``evidence`` is the match rule and ``n_candidates`` the number of clients with that match key.
    ``confidence`` is the selected client's share of the key's occurrences, with one added to the
    denominator to allow for an unregistered person with the same name.
    """
    account_lookup = Lookup(
        holders.withColumn("name", normalize_name("nombre")), ["cuentacorriente"]
    )
    unmatched_payments = materialize(
        account_lookup.attach(payments, spread_by="payment_id", how="left_anti").select(
            "payment_id",
            "nombre",
            normalize_name("nombre").alias("text"),
            *_USAGE_COLUMNS,
        )
    )
    name_lookup = Lookup(
        _resolve_registered_names(unmatched_payments, account_lookup.table), ["text"]
    )
    candidates = Lookup(name_lookup.table.select("name").distinct(), ["name"]).attach(
        account_lookup.table, spread_by="holder_id", how="left_semi"
    )
    top_holder_lookup = Lookup(
        _top_holder_per_match_key(_count_holder_usage(payments, candidates)),
        ["kind", "clue"],
    )

    best_matches = _select_best_matches(
        name_lookup.attach(unmatched_payments, spread_by="payment_id"),
        top_holder_lookup,
    )
    matches = _clear_weak_matches(materialize(best_matches))
    holder_details = candidates.select("holder_id", "cuentacorriente", "nombre").toDF(
        *_HOLDER_COLUMNS
    )
    enriched = Lookup(holder_details, ["holder_id"]).attach(
        matches, spread_by="payment_id"
    )
    return enriched.select(
        "payment_id", "nombre", *_HOLDER_COLUMNS, "evidence", *_CONFIDENCE_COLUMNS
    )


def client_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match payments without a known account to registered clients by name, card and usage."""
    holders = get_current_holders(read_registrations(spark, data_dir))
    return match_clients(read_archive_payments(spark, data_dir), holders)


def _resolve_registered_names(
    unmatched_payments: DataFrame, holders: DataFrame
) -> DataFrame:
    """Map ``text`` to a registered ``name``: exact match, else the most common one edit away."""
    name_counts = holders.groupBy(col("name").alias("text")).agg(count("*").alias("n"))
    payment_names = unmatched_payments.select("text").distinct()
    exact_matches = payment_names.join(name_counts, "text", "left_semi").withColumn(
        "name", col("text")
    )
    sort_key = struct(-col("n"), col("text").alias("name")).alias("choice")
    fuzzy_matches = best_within_one_edit(
        payment_names.join(name_counts, "text", "left_anti"),
        name_counts.select("text", sort_key),
    )
    return exact_matches.unionByName(fuzzy_matches.select("text", "choice.name"))


def _count_holder_usage(payments: DataFrame, holders: DataFrame) -> DataFrame:
    """Count each holder's payments by card and location; a registration counts as one payment."""
    registration_counts = holders.select(
        "holder_id", "name", "cuentacorriente", "tarjeta", "ciudad", lit(1).alias("n")
    )
    holder_lookup = Lookup(
        holders.select("cuentacorriente", "holder_id", "name"), ["cuentacorriente"]
    )
    payment_counts = (
        holder_lookup.attach(payments, spread_by="payment_id", how="inner")
        .groupBy("holder_id", "name", *_USAGE_COLUMNS)
        .agg(count("*").alias("n"))
    )
    return payment_counts.unionByName(registration_counts, allowMissingColumns=True)


def _top_holder_per_match_key(usage_counts: DataFrame) -> DataFrame:
    """Return the most frequent holder for each match key, breaking ties by lowest id."""
    return (
        _explode_match_keys(usage_counts, "holder_id", "n")
        .groupBy("kind", "clue", "holder_id")
        .agg(*sum_columns("n"))
        .groupBy("kind", "clue")
        .agg(
            F.min(struct(-col("n"), "holder_id"))["holder_id"].alias("holder_id"),
            count("*").alias("n_candidates"),
            (F.max("n") / (F.sum("n") + 1)).alias("confidence"),
        )
    )


def _select_best_matches(
    unmatched_payments: DataFrame, top_holder_lookup: Lookup
) -> DataFrame:
    """Select the top holder from each payment's highest-priority matching rule."""
    payment_columns = ("payment_id", "cuentacorriente", "nombre")
    match_priority = when(col("holder_id").isNotNull(), col("kind"))
    return (
        top_holder_lookup.attach(
            _explode_match_keys(unmatched_payments, *payment_columns),
            spread_by="payment_id",
        )
        .groupBy(*payment_columns)
        .agg(
            get(lit(list(MATCH_RULES)), F.min(match_priority)).alias("evidence"),
            *[
                min_by(name, match_priority).alias(name)
                for name in ("holder_id", *_CONFIDENCE_COLUMNS)
            ],
        )
    )


def _clear_weak_matches(matches: DataFrame) -> DataFrame:
    """Null out the matches of accounts with enough payments but too few strong matches."""
    strong_share = count_if(col("evidence").isin(*_STRONG_MATCH_RULES)) / count("*")
    is_rejected = (count("*") >= _MIN_EVIDENCE_COUNT) & (
        strong_share < _MIN_STRONG_MATCH_SHARE
    )
    accounts = (
        filter_has_account(matches)
        .groupBy("cuentacorriente")
        .agg(is_rejected.alias("stranger"))
    )
    rejected_lookup = Lookup(accounts.where("stranger"), ["cuentacorriente"])
    is_accepted = col("stranger").isNull()
    return rejected_lookup.attach(matches, spread_by="payment_id").withColumns(
        {
            name: when(is_accepted, col(name))
            for name in ("holder_id", "evidence", *_CONFIDENCE_COLUMNS)
        }
    )


def _explode_match_keys(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Emit the index ``kind`` and key hash ``clue`` per rule with no null fields; nulls if none."""
    normalized_fields = {
        "account": lower("cuentacorriente"),
        "card": lower("tarjeta"),
        "city": lower("ciudad"),
        "terminal": when(has_gps_fix(), concat_ws(" ", *POSITION_COLUMNS)),
    }
    match_keys = []
    for rule_index, rule_fields in enumerate(MATCH_RULES.values()):
        key_columns = ["name", *rule_fields]
        digest = unhex(md5(concat_ws("\0", *key_columns)))
        match_key = struct(lit(rule_index).alias("kind"), digest.alias("clue"))
        match_keys.append(when(concat(*key_columns).isNotNull(), match_key))
    return df.withColumns(normalized_fields).select(
        *passthrough_columns, inline_outer(array_compact(array(*match_keys)))
    )
