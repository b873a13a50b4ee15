"""Day-to-day changes, lead times and repaired dimensions on rows made up for the tests."""

import datetime as dt
from petledger.operators.inventory import adoption_lead_time, changes_by_day
from petledger.schema import LINE_KEY, RAW_COLUMNS


def _lines(spark, rows):
    """Raw lines of (file, line, pet, status, date); the other fields are null."""
    columns = [*LINE_KEY, *RAW_COLUMNS]
    made = []
    for values in rows:
        given = dict(zip(("snapshot_file", "line_no", "pet_id", "status", "snapshot_date"), values))
        made.append(tuple(given.get(c) for c in columns))
    return spark.createDataFrame(made, ", ".join(f"{c} {'long' if c == 'line_no' else 'string'}" for c in columns))


def test_changes_from_each_date_to_the_next(spark):
    rows = [
        ("a", 1, "stays", "open", "2024-01-01"), ("a", 2, "leaves", "open", "2024-01-01"), ("a", 3, "back", None, "2024-01-01"),
        ("b", 1, "stays", "open", "2024-01-05"), ("b", 2, "new", "held", "2024-01-05"), ("b", 3, "new", "open", "2024-01-05"),
        ("c", 1, "stays", None, "2024-01-06"), ("c", 2, "new", "open", "2024-01-06"), ("c", 3, "back", "open", "2024-01-06"),
        ("c", 3, "back", "open", "2024-01-06"), ("c", 4, "", "open", "2024-01-06"), ("c", 5, None, "open", "2024-01-06"),
        ("refused", 1, "stays", "x", "2024-01-07"), ("refused", 2, "stays", "x", "2024-01-08"),
    ]
    got = {(r[0].day, *r[1:]) for r in changes_by_day(_lines(spark, rows)).collect()}
    assert got == {
        (5, "leaves", "removed", "Open", None), (5, "back", "removed", None, None), (5, "new", "added", None, "Open"),
        (6, "stays", "status", "Open", None), (6, "back", "added", None, "Open"),
    }
    assert changes_by_day(_lines(spark, rows).limit(0)).count() == 0


def test_lead_time_merges_names_and_counts_negative_days(spark):
    day = lambda n: dt.date(2024, 1, n)
    animals = spark.createDataFrame(
        [("s1", "t1", day(10), day(12)), ("s2", "t1", day(10), day(9)), ("s1", None, day(1), day(2)), ("s1", "t1", None, day(2)), ("s1", "t1", day(1), day(5)),
         ("s2", "t1", day(1), day(2))],
        "shelter_id string, type_id string, date_arrived date, adopted_date date",
    )
    types = spark.createDataFrame([("Dog", "t1"), ("Dog", "t1")], "type string, type_id string")
    shelters = spark.createDataFrame([("Home", "s1"), ("Home", "s2")], "shelter_name string, shelter_id string")
    assert [tuple(r) for r in adoption_lead_time(animals, types, shelters).collect()] == [("Home", "Dog", 4, 1.5, 1.5)]
