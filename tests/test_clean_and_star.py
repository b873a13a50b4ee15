import datetime as dt

from pyspark.sql import functions as F

from petledger.operators import clean as C
from petledger.operators import star as S
from petledger.operators import views as V
from tests.rows import FILE_A, dirty_file_a, frame, pet, raw_line


def _by_line(df):
    return {r["line_no"]: r for r in df.collect()}


def test_dirty_rows_are_repaired(spark):
    raw = frame(spark, dirty_file_a())
    clean = _by_line(C.clean_lines(raw))
    assert clean[1]["status"] == "Available" and clean[1]["adopted_date"] is None
    assert clean[2]["status"] == "Adopted" and clean[2]["type"] == "Dog" and clean[2]["breed"] == "Beagle"
    assert clean[3]["age"] == 2 and clean[3]["adopted_date"] == dt.date(2024, 3, 1) and clean[3]["type"] == "Cat"
    assert clean[4]["age"] is None and clean[4]["adopted_date"] == dt.date(2024, 3, 1)
    assert clean[5]["date_arrived"] is None and clean[5]["adopted_date"] is None
    assert clean[5]["status"] == "Available" and clean[5]["type"] == "Guinea-Pig"
    assert clean[6]["status"] == "On_Hold" and clean[6]["breed"] == "beagle"
    assert clean[7]["status"] == "Adopted" and clean[7]["adopted_date"] == dt.date(2024, 5, 1)


def test_each_rule_fires_twice(spark):
    counts = C.repair_counts(frame(spark, dirty_file_a())).first()
    assert (counts["lines"], counts["rule1_fixes"], counts["rule2_fills"]) == (7, 2, 2)


def test_cleaning_keeps_rows_and_is_idempotent(spark):
    raw = frame(spark, dirty_file_a() + dirty_file_a())  # the file delivered twice
    lines = C.distinct_lines(raw)
    once = C.clean_lines(lines)
    assert once.count() == 7
    as_text = once.select(*[F.col(c).cast("string").alias(c) for c in once.columns])
    twice = C.clean_lines(as_text)
    twice_text = twice.select(*[F.col(c).cast("string").alias(c) for c in twice.columns])
    def key(r):
        return tuple("" if v is None else str(v) for v in r)

    assert sorted(map(tuple, twice_text.collect()), key=key) == sorted(map(tuple, as_text.collect()), key=key)


def test_after_rules_adoption_date_iff_adopted(spark):
    clean = C.clean_lines(frame(spark, dirty_file_a()))
    bad = clean.where(
        F.col("snapshot_date").isNotNull() & (F.col("adopted_date").isNotNull() != (F.col("status") == "Adopted"))
    )
    assert bad.count() == 0


def test_dimensions_and_views_on_dirty_file(spark):
    clean = C.clean_lines(frame(spark, dirty_file_a()))
    types = S.dim_pet_types(clean)
    breeds = S.dim_breeds(clean)
    shelters = S.dim_shelters(clean)
    assert (types.count(), breeds.count(), shelters.count()) == (3, 5, 3)
    fact = S.fact_animals(clean)
    assert fact.where("type_id is null or breed_id is null or shelter_id is null").count() == 0
    by_type = {r["type"]: r["total_animals"] for r in V.latest_animals_by_type(fact, types).collect()}
    assert by_type == {"Dog": 4, "Cat": 2, "Guinea-Pig": 1}
    by_breed = {r["breed"]: r["total_animals"] for r in V.latest_animals_by_breed(fact, breeds).collect()}
    assert by_breed == {"Mixed": 3, "Beagle": 2, "Teddy": 1, "beagle": 1}
    by_shelter = {r["shelter_name"]: r["total_animals"] for r in V.latest_animals_by_shelter(fact, shelters).collect()}
    assert by_shelter == {"North": 4, "South": 3}
    adoptions = {r["shelter_name"]: r["total_adoptions"] for r in V.latest_adoptions_by_shelter(fact, shelters).collect()}
    assert adoptions == {"North": 2, "South": 2}


def test_fact_ids_resolve_back_to_natural_keys(spark):
    clean = C.clean_lines(frame(spark, dirty_file_a()))
    fact = S.attach_ids(clean)
    back = (
        fact.join(S.dim_pet_types(clean).withColumnRenamed("type", "t2"), "type_id", "left")
        .join(S.dim_breeds(clean).select("breed_id", F.col("breed").alias("b2")), "breed_id", "left")
        .join(S.dim_shelters(clean).select("shelter_id", F.col("shelter_name").alias("s2"), F.col("city").alias("c2")), "shelter_id")
    )
    assert back.where("not (type <=> t2 and breed <=> b2 and shelter_name <=> s2 and city <=> c2)").count() == 0


def test_lookup_joins_equal_derived_ids(spark):
    rows = dirty_file_a() + [raw_line(FILE_A, 8, 8, type_=None, breed=None, city=None, state=None)]
    clean = C.clean_lines(frame(spark, rows))
    joined = S.lookup_shelter_id(
        S.lookup_breed_id(S.lookup_type_id(clean, S.dim_pet_types(clean)), S.dim_breeds(clean)), S.dim_shelters(clean)
    )
    derived = S.attach_ids(clean)
    cols = ["line_no", "type_id", "breed_id", "shelter_id"]
    assert sorted(joined.select(*cols).collect()) == sorted(derived.select(*cols).collect())
    line8 = joined.where("line_no = 8").first()
    assert line8["type_id"] is None and line8["breed_id"] is None and line8["shelter_id"] is not None


def test_mixed_breed_under_two_types_gets_two_ids(spark):
    clean = C.clean_lines(frame(spark, dirty_file_a()))
    mixed = S.dim_breeds(clean).where("breed = 'Mixed'").collect()
    assert len({r["breed_id"] for r in mixed}) == 2
    assert pet(1).startswith("00000000")
