"""Preferred spellings of names and the rows that take them."""

import duckdb

from quire.plans import harmonised_names as names


def test_the_most_frequent_spelling_wins_and_a_second_pass_changes_nothing(spark):
    given = [(1, "Science", "Riyadh"), (2, "Science", " "), (2, "Science", " "), (3, " science", ""), (3, " science", ""), (3, " science", ""),
             (4, "SCIENCE  Fiction", "Jeddah"), (5, "Science\tfiction", "jeddah"), (6, "Sciénce", None)]
    rows = spark.createDataFrame(given, "id long, category string, city string")
    found = names.preferred_spellings(rows, ["category", "city"], "id")
    assert {(r[0], r[1]): (r[2], r[3]) for r in found.collect()} == {
        ("category", "Science"): ("Science", 2), ("category", " science"): ("Science", 1), ("category", "Sciénce"): ("Sciénce", 1),
        ("category", "SCIENCE  Fiction"): ("SCIENCE  Fiction", 1), ("category", "Science\tfiction"): ("SCIENCE  Fiction", 1),
        ("city", "Riyadh"): ("Riyadh", 1), ("city", " "): ("", 1), ("city", ""): ("", 1),
        ("city", "Jeddah"): ("Jeddah", 1), ("city", "jeddah"): ("Jeddah", 1)}
    once = names.harmonise(rows, found, ["category", "city"])
    assert once.columns == rows.columns and once.count() == len(given)
    assert {r["category"] for r in once.collect()} == {"Science", "SCIENCE  Fiction", "Sciénce"}
    assert names.preferred_spellings(once, ["category", "city"], "id").where("spelling != preferred_spelling").count() == 0


def test_spellings_of_submissions_equal_their_sql(spark, data_dir):
    folder, db = f"{data_dir}/sf0.001", duckdb.connect()
    db.sql(f"CREATE VIEW book_submissions AS FROM '{folder}/book_submissions.parquet'")
    got = names.harmonise_catalogue_names(spark, folder).collect()
    assert got and sorted(map(tuple, got)) == sorted(db.sql(names.PREFERRED_SPELLINGS_SQL).fetchall())
