"""Allow-lists, concept mapping of measurements, and grouping of diagnosis codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import strip_whitespace, three_digit_prefix
from cohortlens.operators.lookup import MAX_LITERAL_ENTRIES, CodeTable, attach_code, keep_listed

CHART_TABLE = "chartevents"
LAB_TABLE = "labevents"


# Allow-lists ------------------------------------------------------------------------------

def allow_list_codes(allow_lists: DataFrame) -> DataFrame:
    """Clean code sets from raw lines: trimmed (carriage returns and leading spaces
    included), blank lines dropped, one row per (list_name, code). Codes stay text."""
    return (
        allow_lists.select("list_name", strip_whitespace("line").alias("code"))
        .where(F.col("code") != "")
        .distinct()
    )


def listed_item_ids(allow_lists: DataFrame, list_name: str) -> CodeTable:
    """Item ids whose decimal text is a listed code. A code that is not the canonical
    decimal form of an integer can never equal an itemid written in decimal, so it is left
    out here (it still appears in the list and in the audit)."""
    codes = (allow_lists.select("list_name", strip_whitespace("line").alias("code"))
             .where((F.col("list_name") == list_name) & (F.col("code") != "")))
    canonical = F.col("code").rlike("^(0|-?[1-9][0-9]{0,17})$")
    return CodeTable.of(codes.where(canonical).select(F.col("code").cast("long").alias("itemid")),
                        "itemid")


def keep_allowed(rows: DataFrame, listed: CodeTable) -> DataFrame:
    """Rows whose itemid, written in decimal, equals a code of the list."""
    return keep_listed(rows, "itemid", listed)


# Concepts ---------------------------------------------------------------------------------

def concept_items(d_items: DataFrame, table: str, dropped: tuple[str, ...] = ()) -> CodeTable:
    """(itemid, concept) for items whose concept applies to rows of ``table``."""
    out = d_items.where((F.col("linksto") == table) & F.col("concept").isNotNull())
    if dropped:
        out = out.where(~F.col("concept").isin(list(dropped)))
    return CodeTable.of(out, "itemid", "concept")


def map_concepts(rows: DataFrame, items: CodeTable) -> DataFrame:
    """Rows whose item has a concept in ``items``, with the concept added; the raw item is
    kept and values are neither converted nor range-checked."""
    return attach_code(rows, "itemid", items, "concept")


# Diagnosis groups -------------------------------------------------------------------------

RULE_COLUMNS = ["rule_id", "priority", "group_name", "kind", "code_from", "code_to"]


def _sql_text(value: str) -> str:
    """A SQL string literal holding ``value`` exactly."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _rule_condition(code_sql: str, kind: str, code_from: str, code_to: str | None) -> str:
    if kind == "exact":
        return f"{code_sql} = {_sql_text(code_from)}"
    if kind == "prefix":
        return f"startswith({code_sql}, {_sql_text(code_from)})"
    if kind == "range":
        head = f"substring({code_sql}, 1, 3)"
        return (f"(CASE WHEN {head} RLIKE '^[0-9]{{3}}$' THEN CAST({head} AS INT) END"
                f" BETWEEN {int(code_from)} AND {int(code_to)})")
    raise ValueError(f"unknown diagnosis rule kind {kind!r}")


def diagnosis_rules(dx_rules: DataFrame):
    """The grouping rules, collected once when there are at most MAX_LITERAL_ENTRIES of them
    (each becomes a branch of one expression); a larger rule table is returned as is and
    matched by joins instead."""
    rules = dx_rules.select(*RULE_COLUMNS).limit(MAX_LITERAL_ENTRIES + 1).collect()
    return dx_rules if len(rules) > MAX_LITERAL_ENTRIES else rules


def _group_by_joins(diagnoses: DataFrame, dx_rules: DataFrame) -> DataFrame:
    """The first matching rule per diagnosis for rule tables too large for one expression.
    Exact rules join on the code, prefix rules on each prefix of the code, range rules on
    the code's three-digit head expanded over the range; the match with the lowest
    (priority, rule_id) wins."""
    rules = dx_rules.select(*RULE_COLUMNS)
    unknown = rules.where(~F.col("kind").isin("exact", "prefix", "range") | F.col("kind").isNull()).first()
    if unknown:
        raise ValueError(f"unknown diagnosis rule kind {unknown['kind']!r}")
    codes = diagnoses.select("row_id", "subject_id", "icd9_code")
    exact = codes.join(rules.where(F.col("kind") == "exact"),
                       F.col("icd9_code") == F.col("code_from"))
    prefixes = codes.select("*", F.explode(F.sequence(F.lit(0), F.length("icd9_code"))).alias("n"))
    prefixes = prefixes.select("row_id", "subject_id", "icd9_code",
                               F.expr("substring(icd9_code, 1, n)").alias("prefix"))
    prefix = prefixes.join(rules.where(F.col("kind") == "prefix"), F.col("prefix") == F.col("code_from")) \
        .drop("prefix")
    ranges = (rules.where((F.col("kind") == "range") & (F.col("code_from").cast("int") <= F.col("code_to").cast("int")))
              .select("*", F.explode(F.sequence(F.col("code_from").cast("int"), F.col("code_to").cast("int")))
                      .alias("head")))
    ranged = codes.withColumn("head", three_digit_prefix("icd9_code")).join(ranges, "head").drop("head")
    matches = exact.unionByName(prefix).unionByName(ranged)
    return (matches.groupBy("row_id", "subject_id", "icd9_code")
            .agg(F.min(F.struct("priority", "rule_id", "group_name")).alias("first"))
            .select("row_id", "subject_id", "icd9_code", F.col("first.group_name").alias("group_name")))


def diagnosis_group(rules, code: str = "icd9_code") -> Column:
    """Column giving the group of the first matching rule (lowest priority, then rule id),
    or null. Codes are compared exactly as stored. ``rules`` is the rule table or its
    collected rows; the rules compile into one ordered CASE expression, so grouping needs
    no join and no shuffle."""
    if isinstance(rules, DataFrame):
        rules = diagnosis_rules(rules)
        if isinstance(rules, DataFrame):
            raise ValueError("rule table too large for one expression; use group_diagnoses")
    if not rules:
        return F.lit(None).cast("string")
    code_sql = f"`{code}`"
    ordered = sorted(rules, key=lambda r: (r["priority"], r["rule_id"]))
    branches = " ".join(
        f"WHEN {_rule_condition(code_sql, r['kind'], r['code_from'], r['code_to'])}"
        f" THEN {_sql_text(r['group_name'])}" for r in ordered)
    return F.expr(f"CASE {branches} END")


def group_diagnoses(diagnoses: DataFrame, dx_rules) -> DataFrame:
    """Each diagnosis with its study group; codes no rule matches are dropped, repeated
    codes are all kept."""
    if isinstance(dx_rules, DataFrame):
        dx_rules = diagnosis_rules(dx_rules)
        if isinstance(dx_rules, DataFrame):
            return _group_by_joins(diagnoses, dx_rules)
    return (diagnoses.select("row_id", "subject_id", "icd9_code",
                             diagnosis_group(dx_rules).alias("group_name"))
            .where(F.col("group_name").isNotNull()))


def select_diagnoses(diagnoses: DataFrame, dx_rules) -> DataFrame:
    """The diagnoses some grouping rule matches, unchanged. Uses the same matching as
    ``group_diagnoses``, so both keep exactly the same rows."""
    if isinstance(dx_rules, DataFrame):
        dx_rules = diagnosis_rules(dx_rules)
        if isinstance(dx_rules, DataFrame):
            return group_diagnoses(diagnoses, dx_rules).select("row_id", "subject_id", "icd9_code")
    return (diagnoses.where(diagnosis_group(dx_rules).isNotNull())
            .select("row_id", "subject_id", "icd9_code"))


def unmatched_diagnosis_codes(diagnoses: DataFrame, dx_rules) -> DataFrame:
    """Codes, exactly as stored, that no rule matches, with row and patient counts."""
    if isinstance(dx_rules, DataFrame):
        dx_rules = diagnosis_rules(dx_rules)
    if isinstance(dx_rules, DataFrame):
        unmatched = diagnoses.join(group_diagnoses(diagnoses, dx_rules).select("row_id"), "row_id", "left_anti")
    else:
        unmatched = diagnoses.where(diagnosis_group(dx_rules).isNull())
    return (unmatched
            .groupBy("icd9_code")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("subject_id").alias("n_patients")))


# Audit ------------------------------------------------------------------------------------

def allow_list_audit(allow_lists: DataFrame, d_items: DataFrame) -> DataFrame:
    """Listed codes that are unknown or have no concept for the list's table, and items with
    a concept that the list lacks."""
    pairing = allow_lists.sparkSession.createDataFrame(
        [("chart", CHART_TABLE), ("lab", LAB_TABLE)], "list_name string, linksto string")
    listed = allow_list_codes(allow_lists).join(F.broadcast(pairing), "list_name")
    items = d_items.select(F.col("itemid").cast("string").alias("code"), "linksto",
                           F.col("concept").alias("item_concept"))
    known = items.select("code").distinct()
    mapped = items.select("code", "linksto", "item_concept").where(F.col("item_concept").isNotNull())
    listed_rows = (
        listed.join(F.broadcast(known.withColumn("known", F.lit(True))), "code", "left")
        .join(F.broadcast(mapped), ["code", "linksto"], "left")
        .select(
            "list_name", "code",
            F.when(F.col("known").isNull(), "listed_unknown")
            .when(F.col("item_concept").isNull(), "listed_unmapped")
            .otherwise("listed_mapped").alias("status"),
            F.col("item_concept").alias("concept"),
        )
    )
    unlisted = (
        mapped.join(F.broadcast(pairing), "linksto")
        .join(listed.select("list_name", "code"), ["list_name", "code"], "left_anti")
        .select("list_name", "code", F.lit("mapped_unlisted").alias("status"),
                F.col("item_concept").alias("concept"))
    )
    return listed_rows.unionByName(unlisted)
