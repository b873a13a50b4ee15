"""Inventory size over time: distinct animals listed on each snapshot date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petledger.operators.batches import accepted_files
from petledger.operators.joins import lookup_join, materialize
from petledger.operators.clean import clean_lines


def _listed(raw: DataFrame, *extra: str) -> DataFrame:
    """(snapshot_date, pet_id, extra...) of cleaned lines of accepted files, date and pet present."""
    accepted = lookup_join(raw, accepted_files(raw).select("snapshot_file"), ["snapshot_file"], "left_semi")
    clean = clean_lines(accepted).select("snapshot_date", "pet_id", *extra)
    return clean.where(F.col("snapshot_date").isNotNull() & F.col("pet_id").isNotNull() & (F.col("pet_id") != ""))


def animals_by_day(raw: DataFrame) -> DataFrame:
    """Exact distinct animals per date: deduplicated per (date, pet) map-side, then counted."""
    return _listed(raw).groupBy("snapshot_date").agg(F.count_distinct("pet_id").alias("animals"))


def approx_animals_by_day(raw: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate per date: fixed memory per date however many animals it lists.

    At the default 1% relative standard deviation an estimate lies well within
    5% of the exact count; small counts are counted exactly by the sketch.
    """
    return _listed(raw).groupBy("snapshot_date").agg(
        F.approx_count_distinct("pet_id", relative_sd).cast("double").alias("approx_animals")
    )


def animals_by_shelter_by_day(raw: DataFrame) -> DataFrame:
    """Distinct animals listed per snapshot date and shelter name, and how many of them read 'Adopted'.

    Unlike the trend views over the fact, which keep one current row per
    animal, this counts an animal on every date a file lists it. Lines without
    a shelter name are left out; shelters of one name in several cities merge.
    """
    listed = _listed(raw, "shelter_name", "status").where(F.col("shelter_name").isNotNull())
    per_animal = listed.groupBy("snapshot_date", "shelter_name", "pet_id").agg(
        F.max(F.col("status").eqNullSafe("Adopted").cast("int")).alias("_adopted")
    )
    return per_animal.groupBy("snapshot_date", "shelter_name").agg(
        F.count(F.lit(1)).alias("animals"), F.sum("_adopted").cast("long").alias("adopted_animals")
    )


def _calendar(listed: DataFrame) -> DataFrame:
    """Every date with listings, with the date before it and the one after it."""
    days = Window.orderBy("snapshot_date")  # one row for each date, however many animals
    return listed.select("snapshot_date").distinct().select(
        "snapshot_date", F.lag("snapshot_date").over(days).alias("day_before"), F.lead("snapshot_date").over(days).alias("day_after")
    )


def changes_by_day(raw: DataFrame) -> DataFrame:
    """(snapshot_date, pet_id, change, old_status, new_status): what differs from each date to the one before it.

    An animal is 'added' when only the later date lists it, 'removed' when only
    the earlier one does, and 'status' when both do with different status. Of
    several lines of an animal on a date the one of the last file counts, then
    the last line. Each animal's dates are compared with the calendar of all
    dates, so one animal's listings are all that a window holds.
    """
    last = F.max(F.struct("snapshot_file", "line_no", "status"))
    listed = materialize(
        _listed(raw, "snapshot_file", "line_no", "status").groupBy("snapshot_date", "pet_id").agg(last["status"].alias("status")), "listed"
    )
    calendar = _calendar(listed)
    animal = Window.partitionBy("pet_id").orderBy("snapshot_date")
    placed = listed.join(calendar, "snapshot_date").withColumns(
        {
            "seen_before": F.lag("snapshot_date").over(animal),
            "old_status": F.lag("status").over(animal),
            "seen_after": F.lead("snapshot_date").over(animal),
        }
    )

    def change(when, day: str, kind: str, old, new):
        parts = {"snapshot_date": F.col(day), "change": F.lit(kind), "old_status": old, "new_status": new}
        return F.when(when, F.struct(*[value.alias(name) for name, value in parts.items()]))

    none, status, old = F.lit(None).cast("string"), F.col("status"), F.col("old_status")
    stayed = F.col("seen_before").eqNullSafe(F.col("day_before"))
    changes = F.array(
        change(F.col("day_before").isNotNull() & ~stayed, "snapshot_date", "added", none, status),
        change(F.col("day_before").isNotNull() & stayed & ~old.eqNullSafe(status), "snapshot_date", "status", old, status),
        change(F.col("day_after").isNotNull() & ~F.col("seen_after").eqNullSafe(F.col("day_after")), "day_after", "removed", status, none),
    )
    return placed.select("pet_id", F.inline(F.array_compact(changes))).select(
        "snapshot_date", "pet_id", "change", "old_status", "new_status"
    )


def adoption_lead_time(animals: DataFrame, pet_types: DataFrame, shelters: DataFrame) -> DataFrame:
    """Days from arrival to adoption per shelter and type name: how many adoptions, the mean and the median.

    Animals are first counted per pair of ids and number of days, so the joins
    and the median work on few rows. Negative lead times count too.
    """
    days = F.date_diff("adopted_date", "date_arrived").alias("days")
    counted = animals.where(F.col("date_arrived").isNotNull() & F.col("adopted_date").isNotNull()).groupBy("shelter_id", "type_id", days)
    counted = counted.agg(F.count(F.lit(1)).alias("n"))
    named = counted.join(pet_types.select("type_id", "type").distinct(), "type_id").join(
        shelters.select("shelter_id", "shelter_name").distinct(), "shelter_id"
    )
    return named.groupBy("shelter_name", "type").agg(
        F.sum("n").alias("adoptions"),
        (F.sum(F.col("days") * F.col("n")) / F.sum("n")).alias("avg_days"),
        F.percentile("days", F.lit(0.5), F.col("n")).alias("median_days"),
    )


def adoption_curve(animals: DataFrame) -> DataFrame:
    """(type, days, at_risk, adopted, waiting): what share of each type's animals still waits after so many days.

    ``animals`` has one cleaned line for each. Those not adopted count as
    waiting until they were last seen, which is what the Kaplan-Meier estimate
    needs. Animals are counted per type and number of days first, so the
    running sums work on few rows.
    """
    adopted = F.col("adopted_date").isNotNull()
    days = F.date_diff(F.coalesce("adopted_date", "snapshot_date"), "date_arrived")
    counted = animals.where(F.col("type").isNotNull() & (days >= 0)).groupBy("type", days.alias("days")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(adopted).alias("adopted")
    )
    by_days = Window.partitionBy("type").orderBy("days")
    at_risk = counted.withColumn("at_risk", F.sum("n").over(by_days.rowsBetween(0, Window.unboundedFollowing)))
    stays = F.product(1 - F.col("adopted") / F.col("at_risk")).over(by_days.rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.withColumn("waiting", stays).where("adopted > 0").select("type", "days", "at_risk", "adopted", "waiting")


def monthly_flow(raw: DataFrame) -> DataFrame:
    """Each shelter's months as a balance: opening, arrived, moved_in, moved_out, adopted, gone and closing.

    An animal is in care on a date when a file lists it with any status but
    'Adopted'. Each date is compared with the one before it, and the changes
    belong to the later date's month. Lines without a shelter name form a
    shelter of their own.
    """
    last = F.max(F.struct("snapshot_file", "line_no", "status", "shelter_name"))
    listed = _listed(raw, "snapshot_file", "line_no", "status", "shelter_name").groupBy("snapshot_date", "pet_id").agg(last.alias("_last"))
    in_care = ~F.col("_last.status").eqNullSafe("Adopted")
    listed = materialize(listed.select("snapshot_date", "pet_id", in_care.alias("care"), F.col("_last.shelter_name").alias("shelter")), "listed")
    calendar = _calendar(listed)
    animal = Window.partitionBy("pet_id").orderBy("snapshot_date")
    placed = listed.join(calendar, "snapshot_date").withColumns(
        {
            "_before": F.lag(F.struct("snapshot_date", "care", "shelter")).over(animal),
            "_seen_after": F.lead("snapshot_date").over(animal),
        }
    )
    was_there = F.col("_before.snapshot_date").eqNullSafe(F.col("day_before")) & F.col("day_before").isNotNull() & F.col("_before.care")
    care, moved = F.col("care"), ~F.col("shelter").eqNullSafe(F.col("_before.shelter"))
    left = care & F.col("day_after").isNotNull() & ~F.col("_seen_after").eqNullSafe(F.col("day_after"))

    def change(when: Column, kind: str, day: str, shelter: str) -> Column:
        return F.when(when, F.struct(F.col(day).alias("day"), F.col(shelter).alias("shelter_name"), F.lit(kind).alias("kind")))

    changes = F.array(
        change(F.col("day_before").isNotNull() & care & ~F.coalesce(was_there, F.lit(False)), "arrived", "snapshot_date", "shelter"),
        change(was_there & care & moved, "moved_in", "snapshot_date", "shelter"),
        change(was_there & care & moved, "moved_out", "snapshot_date", "_before.shelter"),
        change(was_there & ~care, "adopted", "snapshot_date", "_before.shelter"),
        change(left, "gone", "day_after", "shelter"),
    )
    month = F.trunc("day", "month").alias("month")
    changed = placed.select(F.inline(F.array_compact(changes))).groupBy(month, "shelter_name", "kind").agg(F.count(F.lit(1)).alias("n"))

    first_day = F.trunc("snapshot_date", "month")
    months = calendar.groupBy(first_day.alias("month")).agg(F.min(F.coalesce("day_before", "snapshot_date")).alias("opening"), F.max("snapshot_date").alias("closing"))
    stands = months.unpivot("month", ["opening", "closing"], "kind", "snapshot_date")
    present = listed.where("care").groupBy("snapshot_date", F.col("shelter").alias("shelter_name")).agg(F.count(F.lit(1)).alias("n"))
    stood = present.join(F.broadcast(stands), "snapshot_date").select("month", "shelter_name", "kind", "n")  # two rows for each month

    kinds = ["opening", "arrived", "moved_in", "moved_out", "adopted", "gone", "closing"]
    return changed.unionByName(stood).groupBy("month", "shelter_name").agg(
        *[F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("n"))), F.lit(0)).cast("long").alias(k) for k in kinds]
    )
