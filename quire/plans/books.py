"""The book-registration preset: record contract, layer checks and templates.

Everything book-specific lives here; the operators are generic.
"""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.functions.dates import is_real_date
from quire.functions.text import has_visible_char
from quire.operators.contract import FieldSpec, RecordContract, Rule

# The platform's current year: the contract refuses later publication years
# and the Silver check's upper bound uses it.
CURRENT_YEAR = 2026
ALLOWED_LANGUAGES = ("Arabic", "English")

CONTRACT_FIELDS = [
    "book_id", "isbn", "title", "author", "publisher_name", "publisher_city",
    "category", "language", "publication_year", "submission_date",
]


def book_contract(current_year: int = CURRENT_YEAR) -> RecordContract:
    """The submission record contract (ten required fields and their value rules)."""
    return RecordContract(fields=(
        FieldSpec("book_id", (Rule("not_positive", "must be greater than 0", lambda c: c <= 0),)),
        FieldSpec("isbn", (Rule("empty", "is an empty text", lambda c: F.length(c) == 0),)),
        FieldSpec("title", (Rule("blank", "has no visible character", lambda c: ~has_visible_char(c)),)),
        FieldSpec("author"),
        FieldSpec("publisher_name"),
        FieldSpec("publisher_city"),
        FieldSpec("category"),
        FieldSpec("language", (Rule("not_allowed", f"is not one of {', '.join(ALLOWED_LANGUAGES)}",
                                    lambda c: ~c.isin(*ALLOWED_LANGUAGES)),)),
        FieldSpec("publication_year", (Rule("future", f"is later than {current_year}",
                                            lambda c: c > F.lit(current_year)),)),
        FieldSpec("submission_date", (Rule("bad_date", "must be a real date written YYYY-MM-DD",
                                           lambda c: ~is_real_date(c)),)),
    ))


SILVER_SCHEMA = T.StructType([
    T.StructField("book_id", T.LongType()),
    T.StructField("isbn", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("publisher_name", T.StringType()),
    T.StructField("publisher_city", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("publication_year", T.IntegerType()),
    T.StructField("submission_date", T.DateType()),
    T.StructField("ingestion_time", T.TimestampType()),
])
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

# Gold document templates; {c} category, {l} language, {n} number_of_books.
LONG_TEMPLATE = (
    "In the {c} category, the library holds {n} books, most of them written in {l}. "
    "This reflects the demand and popularity of {c} titles among readers who prefer {l} content. "
    "Librarians use this data to decide which {c} titles to restock in {l} for the upcoming semester."
)
SHORT_TEMPLATE = "The {c} category contains {n} books in {l}."

# Top-1 answer and citation templates.
ANSWER_TEMPLATE = "Based on the retrieved passage, the library holds {n} books in the {c} category, mostly in {l}."
CITATION_TEMPLATE = "[Source: {doc_id} | Category={c}, Language={l}]"


# DuckDB SQL stating the contract over the ``book_submissions`` view: one row
# per submission with the broken rule of each field (null when the field
# passes).  The white-space class spells out Unicode white space plus
# U+001C..U+001F, as DuckDB's \s is ASCII-only.
VISIBLE_CHAR_SQL = r"[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

CHECKED_SUBMISSIONS_SQL = rf"""
SELECT *,
  CASE WHEN book_id IS NULL THEN 'null' WHEN book_id <= 0 THEN 'not_positive' END AS r_book_id,
  CASE WHEN isbn IS NULL THEN 'null' WHEN isbn = '' THEN 'empty' END AS r_isbn,
  CASE WHEN title IS NULL THEN 'null' WHEN NOT regexp_matches(title, '{VISIBLE_CHAR_SQL}') THEN 'blank' END AS r_title,
  CASE WHEN author IS NULL THEN 'null' END AS r_author,
  CASE WHEN publisher_name IS NULL THEN 'null' END AS r_publisher_name,
  CASE WHEN publisher_city IS NULL THEN 'null' END AS r_publisher_city,
  CASE WHEN category IS NULL THEN 'null' END AS r_category,
  CASE WHEN language IS NULL THEN 'null' WHEN language NOT IN ('Arabic', 'English') THEN 'not_allowed' END AS r_language,
  CASE WHEN publication_year IS NULL THEN 'null' WHEN publication_year > {CURRENT_YEAR} THEN 'future' END AS r_publication_year,
  CASE WHEN submission_date IS NULL THEN 'null'
       WHEN NOT (regexp_full_match(submission_date, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
                 AND substr(submission_date, 1, 4) <> '0000'
                 AND try_strptime(submission_date, '%Y-%m-%d') IS NOT NULL) THEN 'bad_date' END AS r_submission_date
FROM book_submissions
"""

FAILED_FIELDS_SQL = "list_filter([" + ", ".join(
    f"CASE WHEN r_{f} IS NOT NULL THEN '{f}' END" for f in CONTRACT_FIELDS) + "], lambda x: x IS NOT NULL)"
BROKEN_RULES_SQL = "list_filter([" + ", ".join(f"r_{f}" for f in CONTRACT_FIELDS) + "], lambda x: x IS NOT NULL)"
# Error text of a rejected row, in the wording of ``book_contract``.
ERROR_TEXT_SQL = "concat_ws('; ', " + ", ".join(
    f"CASE WHEN r_{s.name} = 'null' THEN '{s.name}: is required' "
    + "".join(f"WHEN r_{s.name} = '{r.name}' THEN '{s.name}: {r.message}' " for r in s.rules) + "END"
    for s in book_contract().fields) + ")"
IS_VALID_SQL = " AND ".join(f"r_{f} IS NULL" for f in CONTRACT_FIELDS)

SUBMISSION_COLUMNS_SQL = ("submission_id, received_at, source_file, book_id, isbn, title, author, publisher_name, "
                          "publisher_city, category, language, publication_year, submission_date")
VALID_SUBMISSIONS_SQL = f"SELECT {SUBMISSION_COLUMNS_SQL} FROM ({CHECKED_SUBMISSIONS_SQL}) WHERE {IS_VALID_SQL}"
# Silver over the valid submissions: one row per ISBN, lowest book_id, then earliest received_at, then lowest id.
SILVER_SQL = f"""
SELECT book_id, isbn, title, author, publisher_name, publisher_city, category, language,
       publication_year, CAST(strptime(submission_date, '%Y-%m-%d') AS DATE) AS submission_date
FROM ({VALID_SUBMISSIONS_SQL})
QUALIFY row_number() OVER (PARTITION BY isbn ORDER BY book_id, received_at, submission_id) = 1
"""
GOLD_SQL = f"SELECT category, language, count(*) AS number_of_books FROM ({SILVER_SQL}) GROUP BY ALL"
