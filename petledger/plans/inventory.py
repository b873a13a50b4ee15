"""Inventory-size history jobs over the raw snapshot lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petledger.operators import inventory as I
from petledger.operators.clean import clean_lines
from petledger.operators.merge import latest_by_snapshot_date
from petledger.plans.cleaning import CLEAN_SNAPSHOT_SQL
from petledger.plans.merging import ACCEPTED_FILES_SQL, BACKFILL_BY_SNAPSHOT_DATE_SQL
from petledger.sources.tables import snapshot_rows, stored_animals, stored_pet_types, stored_shelters


def snapshot_animals_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct animals listed on each snapshot date across accepted files."""
    return I.animals_by_day(snapshot_rows(spark, folder))


def approx_snapshot_animals_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct animals per snapshot date, with bounded memory per date."""
    return I.approx_animals_by_day(snapshot_rows(spark, folder))


def shelter_animals_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct animals listed per snapshot date and shelter name, with how many read 'Adopted'."""
    return I.animals_by_shelter_by_day(snapshot_rows(spark, folder))


def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Animals added, removed or of new status from each snapshot date to the next."""
    return I.changes_by_day(snapshot_rows(spark, folder))


def adoption_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """How many days animals wait from arrival to adoption, per shelter and pet type."""
    return I.adoption_lead_time(stored_animals(spark, folder), stored_pet_types(spark, folder), stored_shelters(spark, folder))


def adoption_curve(spark: SparkSession, folder: str) -> DataFrame:
    """What share of each pet type's animals still waits for adoption after each number of days."""
    return I.adoption_curve(latest_by_snapshot_date(clean_lines(snapshot_rows(spark, folder))))


def monthly_shelter_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Each shelter's month as a balance of animals in care, arrivals, moves, adoptions and other departures."""
    return I.monthly_flow(snapshot_rows(spark, folder))


# Reference SQL (DuckDB): exact distinct animals per date over accepted files.
SNAPSHOT_ANIMALS_BY_DAY_SQL = f"""
SELECT snapshot_date, count(DISTINCT pet_id) AS animals
FROM ({CLEAN_SNAPSHOT_SQL})
WHERE snapshot_file IN (SELECT snapshot_file FROM ({ACCEPTED_FILES_SQL}))
  AND snapshot_date IS NOT NULL AND pet_id IS NOT NULL AND pet_id <> ''
GROUP BY snapshot_date
"""

SHELTER_ANIMALS_BY_DAY_SQL = f"""
SELECT snapshot_date, shelter_name, count(*) AS animals, sum(adopted)::BIGINT AS adopted_animals
FROM (
  SELECT snapshot_date, shelter_name, pet_id, max(CASE WHEN status = 'Adopted' THEN 1 ELSE 0 END) AS adopted
  FROM ({CLEAN_SNAPSHOT_SQL})
  WHERE snapshot_file IN (SELECT snapshot_file FROM ({ACCEPTED_FILES_SQL}))
    AND snapshot_date IS NOT NULL AND pet_id IS NOT NULL AND pet_id <> '' AND shelter_name IS NOT NULL
  GROUP BY snapshot_date, shelter_name, pet_id
)
GROUP BY snapshot_date, shelter_name
"""

SNAPSHOT_CHANGES_SQL = f"""
WITH listed AS (
  SELECT snapshot_date, pet_id, arg_max(struct_pack(s := status), (snapshot_file, line_no)).s AS status
  FROM ({CLEAN_SNAPSHOT_SQL})
  WHERE snapshot_file IN (SELECT snapshot_file FROM ({ACCEPTED_FILES_SQL}))
    AND snapshot_date IS NOT NULL AND pet_id IS NOT NULL AND pet_id <> ''
  GROUP BY snapshot_date, pet_id
), steps AS (
  SELECT snapshot_date AS day, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS day_before
  FROM (SELECT DISTINCT snapshot_date FROM listed)
), later AS (SELECT s.day, l.pet_id, l.status FROM steps s JOIN listed l ON l.snapshot_date = s.day WHERE s.day_before IS NOT NULL),
earlier AS (SELECT s.day, l.pet_id, l.status FROM steps s JOIN listed l ON l.snapshot_date = s.day_before)
SELECT coalesce(n.day, o.day) AS snapshot_date, coalesce(n.pet_id, o.pet_id) AS pet_id,
       CASE WHEN o.day IS NULL THEN 'added' WHEN n.day IS NULL THEN 'removed' ELSE 'status' END AS change,
       o.status AS old_status, n.status AS new_status
FROM later n FULL JOIN earlier o ON n.day = o.day AND n.pet_id = o.pet_id
WHERE n.day IS NULL OR o.day IS NULL OR n.status IS DISTINCT FROM o.status
"""

ADOPTION_LEAD_TIME_SQL = """
SELECT shelter_name, type, count(*) AS adoptions, avg(adopted_date - date_arrived) AS avg_days,
       median(adopted_date - date_arrived) AS median_days
FROM stored_animals
JOIN (SELECT DISTINCT type_id, type FROM stored_pet_types) USING (type_id)
JOIN (SELECT DISTINCT shelter_id, shelter_name FROM stored_shelters) USING (shelter_id)
WHERE date_arrived IS NOT NULL AND adopted_date IS NOT NULL
GROUP BY shelter_name, type
"""

ADOPTION_CURVE_SQL = f"""
WITH waits AS (
  SELECT type, coalesce(adopted_date, snapshot_date) - date_arrived AS days, adopted_date IS NOT NULL AS adopted
  FROM ({BACKFILL_BY_SNAPSHOT_DATE_SQL}) WHERE type IS NOT NULL AND date_arrived IS NOT NULL
), steps AS (
  SELECT a.type, a.days, a.adopted, (SELECT count(*) FROM waits w WHERE w.type = a.type AND w.days >= a.days) AS at_risk
  FROM (SELECT type, days, count(*) AS adopted FROM waits WHERE adopted AND days >= 0 GROUP BY type, days) a
)
SELECT type, days::INTEGER AS days, at_risk, adopted,
       product(1 - adopted / at_risk) OVER (PARTITION BY type ORDER BY days) AS waiting
FROM steps
"""

MONTHLY_SHELTER_FLOW_SQL = f"""
WITH listed AS (
  SELECT snapshot_date AS day, pet_id, arg_max(struct_pack(s := status, n := shelter_name), (snapshot_file, line_no)) AS x
  FROM ({CLEAN_SNAPSHOT_SQL})
  WHERE snapshot_file IN (SELECT snapshot_file FROM ({ACCEPTED_FILES_SQL}))
    AND snapshot_date IS NOT NULL AND pet_id IS NOT NULL AND pet_id <> ''
  GROUP BY snapshot_date, pet_id
), days AS (SELECT day, lag(day) OVER (ORDER BY day) AS before FROM (SELECT DISTINCT day FROM listed)),
care AS (SELECT day, pet_id, x.n AS name FROM listed WHERE x.s IS DISTINCT FROM 'Adopted'),
pairs AS (
  SELECT coalesce(n.day, o.day) AS day, n.pet_id IS NOT NULL AS here, o.pet_id IS NOT NULL AS there, n.name, o.name AS old,
         coalesce(n.pet_id, o.pet_id) AS pet_id
  FROM (SELECT c.* FROM care c JOIN days d ON d.day = c.day WHERE d.before IS NOT NULL) n
  FULL JOIN (SELECT d.day, c.pet_id, c.name FROM care c JOIN days d ON d.before = c.day) o ON n.day = o.day AND n.pet_id = o.pet_id
), events AS (
  SELECT day, name, 'arrived' AS kind FROM pairs WHERE here AND NOT there
  UNION ALL SELECT day, name, 'moved_in' FROM pairs WHERE here AND there AND name IS DISTINCT FROM old
  UNION ALL SELECT day, old, 'moved_out' FROM pairs WHERE here AND there AND name IS DISTINCT FROM old
  UNION ALL SELECT p.day, old, CASE WHEN l.pet_id IS NULL THEN 'gone' ELSE 'adopted' END
  FROM pairs p LEFT JOIN listed l ON l.day = p.day AND l.pet_id = p.pet_id WHERE there AND NOT here
), months AS (
  SELECT date_trunc('month', day)::DATE AS month, max(day) AS last,
         coalesce((SELECT max(e.day) FROM days e WHERE e.day < date_trunc('month', min(d.day))), min(d.day)) AS first
  FROM days d GROUP BY ALL
), counted AS (
  SELECT date_trunc('month', day)::DATE AS month, name, kind FROM events
  UNION ALL SELECT month, name, 'opening' FROM months JOIN care ON day = first
  UNION ALL SELECT month, name, 'closing' FROM months JOIN care ON day = last
)
SELECT month, name AS shelter_name,
       {", ".join(f"count(*) FILTER (kind = '{k}') AS {k}" for k in ("opening", "arrived", "moved_in", "moved_out", "adopted", "gone", "closing"))}
FROM counted GROUP BY month, name
"""
