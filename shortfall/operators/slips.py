"""Return-slip tables extracted from PDF reports: candidate choice and repairs.

Each report file is extracted by several methods (candidates). Per file the
candidate with the best score is used. Extraction merges, drops and shifts cells,
so a row is read outward from what can be recognised in it: the slip number parts
the warehouse and prefix before it from the fields after it, the definitive word and
the counted date part the texts from the figures, and the first coded tablet parts
Total from Open. A field is thus found by what stands around it, not by its column.

Continuation rows are found with ``lead`` over (file, method, page) ordered by
row position: a page is a bounded group, so the window never gathers more
than a page in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shortfall.functions.parsing import name_date

CELLS = [f"c{i}" for i in range(18)]
SLIP_FIELDS = [
    "Wh", "Return_Prefix", "Return_Slip", "Return_Date", "Jobsite", "Cost_Center",
    "Invoice_Date1", "Invoice_Date2", "Customer", "Job_Name", "Definitive", "Counted_Date",
    "Tablets", "Total", "Open", "Tablets_Total", "Counting_Delay", "Validation_Delay",
]
SLIP_KEY = ["source_file", "page", "row_idx"]

SLIP_NUMBER = r"7290000[0-9]{5}"
US_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
OPEN_CODE = r"[0-9]{2,4}[MALT]"
_LAST_WORD = r"(?s)^(.*\S)\s+(Yes|No|Ye)\s*$"
_COUNT_AND_CODES = r"(?s)^\s*([0-9]+)\s+([0-9]+[MALT]\b.*)$"


def candidate_scores(cells: DataFrame) -> DataFrame:
    """Every (file, method) candidate with its score, quality and the choice.

    score = rows + 10 if some c0 contains 'FL' + 10 if a slip prefix appears
    in c0..c4. The best score per file is chosen, ties to the first method
    alphabetically. Grouping is per file, a bounded handful of candidates.
    """
    has_fl = F.coalesce(F.col("c0").contains("FL"), F.lit(False))
    has_slip = F.lit(False)
    for c in CELLS[:5]:
        has_slip = has_slip | F.coalesce(F.col(c).contains("7290000"), F.lit(False))
    scored = cells.groupBy("source_file", "method").agg(
        F.count(F.lit(1)).alias("rows"),
        F.bool_or(has_fl).alias("has_fl"),
        F.bool_or(has_slip).alias("has_slip"),
    )
    scored = scored.withColumn(
        "score", (F.col("rows") + F.when(F.col("has_fl"), 10).otherwise(0)
                  + F.when(F.col("has_slip"), 10).otherwise(0)).cast("bigint"))
    quality = (F.when(F.col("has_fl") & F.col("has_slip"), F.lit("good"))
               .when(F.col("has_slip"), F.lit("acceptable")).otherwise(F.lit("poor")))
    best = F.row_number().over(Window.partitionBy("source_file").orderBy(F.desc("score"), F.asc("method")))
    return scored.select("source_file", "method", "rows", "has_fl", "has_slip", "score",
                         quality.alias("quality"), (best == 1).alias("chosen"))


def chosen_cells(cells: DataFrame) -> DataFrame:
    """Cells of the chosen candidate of each file (a semi-join on file+method)."""
    chosen = candidate_scores(cells).where("chosen").select("source_file", "method")
    return cells.join(chosen, ["source_file", "method"], "left_semi")


def code_list(c: Column) -> Column:
    """Codes parted by commas, blanks or line breaks, joined by ', '."""
    return F.array_join(F.regexp_extract_all(c, F.lit(r"[^,\s]+"), 0), ", ")


def _cell(cells: str, place: int) -> Column:
    return F.coalesce(F.get(F.col(cells), F.lit(place)), F.lit(""))


def _parted(rows: DataFrame) -> DataFrame:
    """Part the row at its slip number: ``front`` words before it, ``rest`` cells after it."""
    holder = F.array_position(F.transform("cells", lambda x: x.rlike(SLIP_NUMBER)), True).cast("int")
    joined = F.array_join(F.slice("cells", F.lit(1), F.col("holder")), " ")
    return (rows.withColumn("holder", holder)
            .withColumn("slip", F.regexp_extract(joined, SLIP_NUMBER, 0))
            .withColumn("front", F.regexp_extract_all(F.substring_index(joined, "7290000", 1), F.lit(r"\S+"), 0))
            .withColumn("rest", F.slice("cells", F.col("holder") + 1, F.lit(len(CELLS)))))


def _figures(rows: DataFrame) -> DataFrame:
    """``texts``: customer, job name, definitive. ``figures``: counted date up to the delays."""
    glued = (F.trim(_cell("rest", 7)) == "") & _cell("rest", 5).rlike(_LAST_WORD)
    texts = F.array(F.when(glued, F.regexp_extract(_cell("rest", 5), _LAST_WORD, 1)).otherwise(_cell("rest", 5)),
                    _cell("rest", 6),
                    F.when(glued, F.regexp_extract(_cell("rest", 5), _LAST_WORD, 2)).otherwise(_cell("rest", 7)))
    after = F.slice("rest", F.lit(9), F.lit(len(CELLS)))
    dated = (F.trim(_cell("rest", 8)) == "") | F.trim(_cell("rest", 8)).rlike(US_DATE)
    rows = rows.select("*", texts.alias("texts"), F.when(dated, after).otherwise(
        F.concat(F.array(F.lit("")), after)).alias("figures"))
    both = _cell("figures", 2)
    split = F.concat(F.slice("figures", 1, 2), F.array(F.regexp_extract(both, _COUNT_AND_CODES, 1),
                                                       F.regexp_extract(both, _COUNT_AND_CODES, 2)),
                     F.slice("figures", F.lit(4), F.lit(len(CELLS))))
    return rows.withColumn("figures", F.when(both.rlike(_COUNT_AND_CODES), split).otherwise(F.col("figures")))


def clean_slips(cells: DataFrame) -> DataFrame:
    """One clean 18-field row per slip row of the chosen candidate of each file."""
    text = F.array(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in CELLS])
    rows = chosen_cells(cells).select("source_file", "method", "page", "row_idx", text.alias("cells"))
    rows = _figures(_parted(rows))
    page = Window.partitionBy("source_file", "method", "page").orderBy("row_idx")
    below = F.when(F.lead("holder").over(page) == 0, F.lead(F.array_join("cells", " ")).over(page))
    rows = rows.withColumn("below", F.coalesce(below, F.lit(""))).where("holder > 0")

    def codes(place: int, form: str) -> Column:
        own = _cell("figures", place)
        more = F.array_join(F.regexp_extract_all("below", F.lit(form), 0), ", ")
        return code_list(F.when(F.trim(own).endswith(","), F.concat(own, more)).otherwise(own))

    words = F.size("front")
    warehouse = F.when(F.get("front", F.lit(0)).rlike("^[A-Z]{2,3}$"), F.get("front", F.lit(0))).otherwise("")
    prefix = F.when(words > F.when(warehouse == "", 0).otherwise(1), F.upper(F.get("front", words - 1))).otherwise("")
    open_codes = codes(3, OPEN_CODE)
    settled = F.get("texts", F.lit(2)).isin("Yes", "Ye") & (F.trim(_cell("figures", 0)) != "")
    fields = [warehouse, prefix, F.col("slip"), *(_cell("rest", k) for k in range(5)),
              *(F.get("texts", F.lit(k)) for k in range(3)), _cell("figures", 0), codes(1, r"\b[0-9]{2,4}\b"),
              _cell("figures", 2), F.when(settled & open_codes.rlike("^[0-5]$"), "").otherwise(open_codes),
              *(_cell("figures", k) for k in range(4, 7))]
    return rows.select(
        "source_file", F.col("page").cast("int").alias("page"), F.col("row_idx").cast("int").alias("row_idx"),
        "method", name_date(F.col("source_file")).alias("fecha_archivo"),
        *(f.alias(name) for f, name in zip(fields, SLIP_FIELDS)))


# Full-text pattern of each checked field, in column order.
FIELD_PATTERNS = [
    ("Wh", r"^[A-Z]{2,3}$"),
    ("Return_Prefix", r"^(RO-[A-Z]{2}|[0-9A-Za-z]{1,10})$"),
    ("Return_Slip", r"^7290000[0-9]{5}$"),
    ("Return_Date", US_DATE),
    ("Jobsite", r"^4[0-9]{7}$"),
    ("Cost_Center", r"^[A-Z]{2}[0-9]{3}$"),
    ("Invoice_Date1", US_DATE),
    ("Invoice_Date2", US_DATE),
    ("Definitive", r"^(Yes|No|Ye)$"),
    ("Tablets", r"^[0-9]{2,4}(, [0-9]{2,4})*$"),
    ("Total", r"^[0-9]+$"),
    ("Tablets_Total", r"^[0-9]+$"),
]


def bad_fields(slips: DataFrame) -> Column:
    """Names of the fields failing their pattern, in column order."""
    flags = [F.when(~F.coalesce(F.col(name).rlike(p), F.lit(False)), F.lit(name)) for name, p in FIELD_PATTERNS]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())
