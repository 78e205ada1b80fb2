"""Jobs over landed party (customer) records: the bronze quality gate, cleaning and protection."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions import columns as C
from lakeshore.operators import aggregates as A
from lakeshore.operators import projections as P
from lakeshore.operators import quality as Q
from lakeshore.operators.changes import dedupe_latest, version_history
from lakeshore.operators.sorting import with_position
from lakeshore.plans.common import party
from lakeshore.session import fresh_path

log = logging.getLogger(__name__)

# The bronze gate's row rules: e-mail and phone patterns must match the whole
# value (\w is ASCII letters, digits and underscore); products are a fixed list.
EMAIL_PATTERN = r"\A[\w.-]+@[\w.-]+\.\w+\z"
PHONE_PATTERN = r"\A[0-9]{10}\z"
ALLOWED_PRODUCTS = ["prod_001", "prod_002", "prod_003"]
STAND_INS = ["#", "NA"]
CONTACT_FIELDS = ["email", "phone", "address", "product_id"]
PII_SALT = "lake-salt-07"


def party_row_rules() -> list[Q.RowRule]:
    """The nine row rules of the bronze party gate that look at one row only."""
    return [
        Q.check_complete("id", "id_complete"),
        Q.check_complete("name", "name_complete"),
        Q.check_range("age", 18, 60, "age_range"),
        Q.check_non_negative("salary", "salary_non_negative"),
        Q.check_pattern("email", EMAIL_PATTERN, "email_pattern"),
        Q.check_pattern("phone", PHONE_PATTERN, "phone_pattern"),
        Q.check_non_negative("transaction_amount", "amount_non_negative"),
        Q.check_allowed("product_id", ALLOWED_PRODUCTS, "product_allowed"),
        Q.check_length("zip_code", 5, "zip_length"),
    ]


UNIQUE_RULE = "id_unique"


def party_rules() -> list[Q.RowRule]:
    """All ten row rules; uniqueness reads the flag added by :func:`with_unique_flag`."""
    return [*party_row_rules(), Q.check_unique(["id"], name=UNIQUE_RULE)]


def gate_party(records: DataFrame) -> DataFrame:
    """Every record with its sorted failed rule names and a pass flag."""
    flagged = Q.with_unique_flag(records, ["id"])
    return Q.apply_rules(flagged, party_rules()).drop("__is_unique")


def table_verdicts(records: DataFrame) -> DataFrame:
    """The two table rules: approximate median income >= 30000 and >= 90% non-NULL addresses."""
    med = F.percentile_approx("income", 0.5, 10000).cast("double")
    addr = F.try_divide(F.count("address"), F.count("*")).cast("double")
    one = records.agg(med.alias("median_income"), addr.alias("address_completeness"))
    return one.select(F.inline(F.array(
        F.struct(F.lit("income_median").alias("rule"), F.col("median_income").alias("metric"),
                 (F.col("median_income") >= 30000).alias("passed")),
        F.struct(F.lit("address_completeness").alias("rule"), F.col("address_completeness").alias("metric"),
                 F.coalesce(F.col("address_completeness") >= 0.9, F.lit(True)).alias("passed")))))


def dq_quarantine_party(spark: SparkSession, root: str) -> DataFrame:
    """Gate the bronze party batch: passing rows to silver, failing rows with rule names to quarantine.

    The gated rows are checkpointed once, then written twice (silver,
    quarantine) without recomputing the rules; the table verdicts are written
    beside them.  Returns silver and quarantine read back, which together equal
    the input row for row.
    """
    gated = gate_party(party(spark, root)).checkpoint()
    base = fresh_path(spark, "party_gate")
    gated.filter("passed").write.parquet(f"{base}/silver")
    gated.filter("NOT passed").write.parquet(f"{base}/quarantine")
    table_verdicts(party(spark, root)).write.parquet(f"{base}/verdicts")
    for v in spark.read.parquet(f"{base}/verdicts").collect():
        log.info("party gate table rule %s: metric %s, passed %s", v.rule, v.metric, v.passed)
    return spark.read.parquet(f"{base}/silver").unionByName(spark.read.parquet(f"{base}/quarantine"))


def dq_rule_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per party rule with the share of passing rows and its verdict, plus address completeness."""
    flagged = Q.with_unique_flag(party(spark, root), ["id"])
    return Q.rule_report(flagged, party_rules(), [("address_completeness", F.count("address"), 0.9)])


def income_median_check(spark: SparkSession, root: str) -> DataFrame:
    """Table rule: approximate median income of the batch reaches 30000."""
    return Q.check_quantile(party(spark, root), "income", 0.5, 30000, value="median_income")


def party_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per column: NULL count and whether it has none, some or only NULLs."""
    return Q.null_profile(party(spark, root))


def protect_party_pii(spark: SparkSession, root: str, salt: str = PII_SALT) -> DataFrame:
    """E-mail and phone replaced by a salted SHA-256, so they join but cannot be read."""
    return Q.protect_columns(party(spark, root), ["email", "phone"], salt)


def nullify_party_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Stand-ins '#' and 'NA' in string columns become NULL."""
    return P.nullify_tokens(party(spark, root), STAND_INS)


def flag_token_rows(spark: SparkSession, root: str) -> DataFrame:
    """Whether any string column of a row holds a stand-in."""
    p = party(spark, root)
    return p.select("id", "updated_at", P.has_token(p, STAND_INS).alias("has_token"))


def fill_party_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Per-type defaults: -9999 for int/bigint, 'unknown' for strings; other types keep NULLs."""
    return P.fill_by_type(party(spark, root))


def non_numeric_zip_codes(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose zip code holds a character other than ASCII digits."""
    return P.non_numeric_rows(party(spark, root).select("id", "zip_code", "source_file"), "zip_code")


def latest_party(records: DataFrame) -> DataFrame:
    """One row per non-NULL id: latest ``updated_at``, then greatest ``source_file``; differing ties fail."""
    keyed = records.filter(F.col("id").isNotNull())
    return dedupe_latest(keyed, ["id"], [F.col("updated_at").desc(), F.col("source_file").desc()],
                         fail_on_conflict=True)


def party_dedupe_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of each party before a downstream merge; rows without an id are counted and left out."""
    p = party(spark, root)
    log.info("party_dedupe_latest: %d rows without id left out", p.filter(F.col("id").isNull()).count())
    return latest_party(p)


def contact_history(records: DataFrame) -> DataFrame:
    """Every party's contact fields over time, one row per change, from all landed versions."""
    return version_history(records, ["id"], "updated_at", CONTACT_FIELDS, ["source_file", *CONTACT_FIELDS])


def party_scd2_history(spark: SparkSession, root: str) -> DataFrame:
    """Stored type 2 history of the contact fields, to look up a party as of any time."""
    path = fresh_path(spark, "party_history")
    contact_history(party(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def party_last_good_version(spark: SparkSession, root: str) -> DataFrame:
    """Each party's latest version that passes the row rules, so a bad correction never displaces good data.

    ``is_latest`` tells whether no later version, good or bad, has landed.  One
    aggregate per id keeps the greatest good row, so repeated ids are reduced
    before the shuffle.
    """
    p = party(spark, root).filter(F.col("id").isNotNull())
    order = ["updated_at", "source_file", *[c for c in p.columns if c not in ("id", "updated_at", "source_file")]]
    good = F.when(F.size(Q.failed_rules(party_row_rules())) == 0, F.struct(*order))
    best = p.groupBy("id").agg(F.max(good).alias("good"), F.max("updated_at").alias("latest")).filter(F.col("good").isNotNull())
    path = fresh_path(spark, "party_silver")
    best.select("id", *[F.col("good")[c].alias(c) for c in p.columns if c != "id"],
                (F.col("good.updated_at") == F.col("latest")).alias("is_latest")).write.parquet(path)
    return spark.read.parquet(path)


def party_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Dense surrogate keys 1..n in order of updated_at, id, then the other columns (NULLs first)."""
    p = party(spark, root)
    rest = [c for c in p.columns if c not in ("updated_at", "id")]
    order = [F.col(c).asc_nulls_first() for c in ["updated_at", "id", *rest]]
    out = with_position(p, order, "sk")
    return out.select("sk", *p.columns)


def party_row_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """A 64-bit fingerprint of (name, email, phone, address) per row."""
    return party(spark, root).select("id", "updated_at",
                                     C.row_fingerprint(["name", "email", "phone", "address"]).alias("fingerprint"))


def phone_parts(spark: SparkSession, root: str) -> DataFrame:
    """Digits, other characters, area code and remainder of each phone."""
    phone = F.col("phone")
    digits, others = C.split_digits(phone)
    code, rest = C.split_code(phone, "-")
    return party(spark, root).select("id", "phone", digits.alias("digits"), others.alias("non_digits"),
                                     code.alias("code"), rest.alias("remainder"))


def split_party_names(spark: SparkSession, root: str) -> DataFrame:
    """First, middle and last name of each party."""
    first, middle, last = C.split_full_name(F.col("name"))
    return party(spark, root).select("id", "name", first.alias("first_name"), middle.alias("middle_name"),
                                     last.alias("last_name"))


def name_char_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Code point histogram of party names per product."""
    return A.char_frequency(party(spark, root), "name", ["product_id"], "ch", "n")
