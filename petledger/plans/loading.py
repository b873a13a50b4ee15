"""Loading snapshots into the versioned warehouse: one file, a backfill, or a stream batch.

One load is: clean the lines of files not yet in the ledger, refuse files
without exactly one snapshot date, extend the dimensions, reduce the lines to
the last one per animal (file-name order, then line order, so the result
equals loading the files one at a time), upsert those into the fact, write the
new version, audit it, and commit its ledger rows last. The raw lines are
scanned once, whatever the number of files: cleaned, they go to shared
storage, where file dates, dimension keys and last lines each read only their
own columns. The audit reads only the fact partitions that the load rewrote
and adds the counts kept for the others.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petledger.functions import parse_date
from petledger.operators import batches as B
from petledger.operators import clean as C
from petledger.operators import dimensions as D
from petledger.operators import history as H
from petledger.operators import merge as M
from petledger.operators import quality as Q
from petledger.operators.joins import keep_matching, known_rows, lookup_join, materialize
from petledger.plans.warehouse import Warehouse, partition_value
from petledger.schema import FACT_COLUMNS, RAW_COLUMNS, SHELTER_KEY
from petledger.sources import tables as TB
from petledger.sources.csv_snapshot import SNAPSHOT_NAME, content_lines, parse_snapshots

log = logging.getLogger(__name__)

WAREHOUSE_NAMES = {"pet_types": "pet_types", "breeds": "breeds", "shelters": "shelters", "animals": "animals", "ledger": "loaded_snapshots"}


@dataclass
class LoadResult:
    """What one load did: the committed version, new ledger rows, refused files and the audit."""

    version: int
    loaded: DataFrame
    refused: DataFrame
    audit: list = field(default_factory=list)
    committed: bool = False


def warehouse_tables(wh: Warehouse, version: int | None = None) -> dict[str, DataFrame]:
    v = wh.version() if version is None else version
    return {
        "pet_types": wh.table("pet_types", v),
        "breeds": wh.table("breeds", v),
        "shelters": wh.table("shelters", v),
        "animals": wh.table("animals", v),
        "ledger": wh.ledger(),
    }


def unloaded_lines(wh: Warehouse, raw: DataFrame) -> DataFrame:
    """The lines of files that the ledger does not name."""
    return lookup_join(raw, wh.ledger().select("snapshot_file"), ["snapshot_file"], "left_anti")


def refused_files(files: DataFrame) -> DataFrame:
    """Files without exactly one snapshot date, with the number of their dates and undated lines."""
    return files.where(~F.col("accepted")).select("snapshot_file", "date_count", "null_dates")


def _report_refused(refused: DataFrame) -> None:
    if n := refused.count():
        log.warning("refused %d snapshot file(s) without exactly one snapshot date", n)


@dataclass
class StagedLoad:
    """A version whose tables are written but not committed; without new ledger rows there is none.

    ``before`` and ``after`` hold the fact rows of the batch's animals, which all
    lie in the rewritten partitions.
    """

    refused: DataFrame
    version: int | None = None
    ledger_rows: DataFrame | None = None
    before: DataFrame | None = None
    after: DataFrame | None = None


def stage_load(wh: Warehouse, raw: DataFrame, loaded_at: dt.datetime | None = None) -> StagedLoad:
    """Write the next version's tables without committing it."""
    current = wh.version()
    lines = materialize(C.clean_lines(unloaded_lines(wh, raw)), "load-lines")
    pending = materialize(B.dates_per_file(lines.select("snapshot_file", "line_no", "snapshot_date")), "pending-files")
    refused = refused_files(pending)

    ledger = wh.ledger()
    next_seq = F.coalesce(ledger.select(F.max("load_seq")).scalar(), F.lit(0)) + 1
    new_rows = M.new_ledger_rows(ledger, pending.where("accepted"), loaded_at, next_seq)
    if known_rows(new_rows) == 0:
        return StagedLoad(refused)
    version = current + 1
    clean = keep_matching(lines, pending.where("accepted"), ["snapshot_file"])

    if wh.keeps_history():
        wh.add_history(version, H.daily_lines(clean))

    before, after = _merge_lines(wh, version, clean, M.latest_by_load_order(clean))
    return StagedLoad(refused, version, new_rows, before, after)


def _merge_lines(wh: Warehouse, version: int, clean: DataFrame, latest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write ``version``: the dimensions with all keys of the ``clean`` lines, the fact with the one ``latest`` line per animal.

    Returns the pet_ids of these animals' rows before and after.
    """
    current = version - 1
    keys = materialize(D.seen_keys(clean), "natural-keys")
    wh.write_version(version, {"pet_types": D.extend_pet_types(wh.table("pet_types", current), keys)})
    types_next = wh.table("pet_types", version)
    wh.write_version(
        version,
        {
            "breeds": D.extend_breeds(wh.table("breeds", current), types_next, keys),
            "shelters": D.extend_shelters(wh.table("shelters", current), keys),
        },
    )
    source = materialize(_with_ids(wh, version, latest), "latest-lines")
    batch = source.select("pet_id")
    leaving = keep_matching(wh.animals(current).select("pet_id", "snapshot_date"), batch, ["pet_id"])
    touched, days = _touched(leaving, source)
    wh.write_fact(version, M.upsert(wh.animals(current).where(touched), source, "pet_id", FACT_COLUMNS[1:]), days, current)
    return _rows_of(wh, current, touched, batch), _rows_of(wh, version, touched, batch)


def _with_ids(wh: Warehouse, version: int, lines: DataFrame) -> DataFrame:
    """Cleaned lines as fact rows, with the ids of the version's dimensions."""
    return D.attach_warehouse_ids(lines, *[wh.table(t, version) for t in ("pet_types", "breeds", "shelters")]).select(*FACT_COLUMNS)


def _touched(leaving: DataFrame, entering: DataFrame) -> tuple[Column, set[str]]:
    """The date partitions that rows leave or enter, as a condition and by name; all others stay as they are.

    The set of dates is bounded by the calendar, so it is collected to plan the write.
    """
    days = {r[0] for r in leaving.select("snapshot_date").union(entering.select("snapshot_date")).distinct().collect()}
    dated = [d for d in days if d is not None]
    touched = F.col("snapshot_date").isin(dated) if dated else F.lit(False)
    if None in days:
        touched = touched | F.col("snapshot_date").isNull()
    return touched, {partition_value(d) for d in days}


def _rows_of(wh: Warehouse, version: int, touched: Column, batch: DataFrame) -> DataFrame:
    return keep_matching(wh.animals(version).where(touched).select("pet_id"), batch, ["pet_id"])


def audit_version(wh: Warehouse, version: int, ledger: DataFrame, before: DataFrame, after: DataFrame) -> list[dict]:
    """The audit of a version to be committed with ``ledger``.

    The fact's part comes from the counts kept with its partitions and from the
    audit before; only rows of the animals that changed are read.
    """
    tables = warehouse_tables(wh, version) | {"ledger": ledger}
    previous = wh.audit_of(version - 1)
    known = {}
    if previous is not None:
        keys = next(r["violations"] for r in previous if r["check_name"] == "primary_key" and r["column_name"] == "pet_id")
        keys += Q.repeated_key_change(before, after, "pet_id")
        known["animals"] = wh.spark.range(1).select(
            F.lit(WAREHOUSE_NAMES["animals"]).alias("table_name"), F.lit("pet_id").alias("column_name"), F.lit(keys).cast("long").alias("violations")
        )
    return [r.asDict() for r in Q.audit(tables, WAREHOUSE_NAMES, known, wh.profile(version)).collect()]


def load(
    wh: Warehouse, raw: DataFrame, loaded_at: dt.datetime | None = None, gate: bool = False
) -> LoadResult:
    """Load every unrecorded, accepted file of ``raw`` as one new committed version.

    The new version is audited before its ledger rows are committed; with
    ``gate`` the load is refused when the audit finds more violations than the
    version before it had, so a batch cannot break the model.
    """
    staged = stage_load(wh, raw, loaded_at)
    _report_refused(staged.refused)
    if staged.version is None:
        return LoadResult(wh.version(), wh.ledger().limit(0), staged.refused, [])
    version = staged.version
    report = audit_version(wh, version, wh.ledger().unionByName(staged.ledger_rows), staged.before, staged.after)
    if gate:
        before = wh.audit_of(version - 1)
        if before is None:
            before = [r.asDict() for r in Q.audit(warehouse_tables(wh, version - 1), WAREHOUSE_NAMES, None, wh.profile(version - 1)).collect()]
        Q.enforce(report, {(r["check_name"], r["table_name"], r["column_name"]): r["violations"] for r in before})
    wh.save_audit(version, report)
    wh.commit(version, staged.ledger_rows)
    return LoadResult(version, staged.ledger_rows, staged.refused, report, committed=True)


def withdraw(wh: Warehouse, raw: DataFrame, snapshot_file: str) -> int:
    """Take a loaded file back out; its animals return to what the other loaded files say. Returns the new version.

    ``raw`` holds the lines of the loaded files. An animal that no other of them
    lists goes. The file's ledger row goes with its data, so it can load again.
    Fails, and changes nothing, when the file is not loaded, or when the
    warehouse keeps a history, which would still tell of it.
    """
    if wh.ledger().where(F.col("snapshot_file") == snapshot_file).isEmpty():
        raise ValueError(f"{snapshot_file} is not loaded")
    if wh.keeps_history():
        raise ValueError("cannot withdraw a file from a warehouse that keeps a history")
    current = wh.version()
    version = current + 1
    ledger = materialize(wh.ledger().where(F.col("snapshot_file") != snapshot_file), "ledger-left")
    from_file = F.col("snapshot_file").eqNullSafe(snapshot_file)
    leaving = materialize(wh.animals(current).where(from_file).select("pet_id", "snapshot_date"), "withdrawn-animals")
    lines = keep_matching(C.clean_lines(keep_matching(raw, ledger, ["snapshot_file"])), leaving.select("pet_id"), ["pet_id"])

    wh.write_version(version, {name: wh.table(name, current) for name in ("pet_types", "breeds", "shelters")})
    source = materialize(_with_ids(wh, version, M.latest_by_load_order(lines)), "returning-lines")
    touched, days = _touched(leaving, source)
    wh.write_fact(version, wh.animals(current).where(touched & ~from_file).unionByName(source), days, current)
    batch = leaving.select("pet_id")
    before, after = _rows_of(wh, current, touched, batch), _rows_of(wh, version, touched, batch)
    wh.save_audit(version, audit_version(wh, version, ledger, before, after))
    wh.commit(version, ledger, whole=True)
    return version


def reload_corrected(wh: Warehouse, raw: DataFrame) -> DataFrame:
    """Apply files sent again under a loaded name at their old place in load order; returns the refused ones.

    An animal takes the line of the last such file that lists it, unless one of
    its rows came from a file loaded later or not in the ledger. Animals that a
    corrected file no longer lists stay, and so does every ledger row. A second
    run changes nothing.
    """
    current = wh.version()
    places = wh.ledger().select("snapshot_file", "load_seq")
    lines = materialize(C.clean_lines(keep_matching(raw, places, ["snapshot_file"])), "corrected-lines")
    files = materialize(B.dates_per_file(lines.select("snapshot_file", "line_no", "snapshot_date")), "corrected-files")
    _report_refused(refused := refused_files(files))
    good = keep_matching(lines, files.where("accepted"), ["snapshot_file"])
    latest = materialize(M.latest_by_place(lookup_join(good, places, ["snapshot_file"], "inner")), "latest-lines")

    stored = keep_matching(wh.animals(current).select("pet_id", "snapshot_file"), latest.select("pet_id"), ["pet_id"])
    stored = lookup_join(stored, places.withColumnRenamed("load_seq", "_stored"), ["snapshot_file"], "left")
    newer = stored.join(latest.select("pet_id", "load_seq"), "pet_id").where(~F.coalesce(F.col("_stored") <= F.col("load_seq"), F.lit(False)))
    changing = materialize(latest.join(newer.select("pet_id").distinct(), "pet_id", "left_anti").drop("load_seq"), "corrections")
    if known_rows(changing):
        before, after = _merge_lines(wh, current + 1, changing, changing)
        wh.save_audit(current + 1, audit_version(wh, current + 1, wh.ledger(), before, after))
        wh.commit(current + 1, wh.ledger().limit(0))
    return refused


def stored_warehouse(spark: SparkSession, folder: str, root: str) -> Warehouse:
    """A warehouse at ``root`` started from the stored tables in ``folder``."""
    return Warehouse.create(
        spark,
        root,
        TB.stored_animals(spark, folder),
        TB.stored_pet_types(spark, folder),
        TB.stored_breeds(spark, folder),
        TB.stored_shelters(spark, folder),
        TB.loaded_snapshots(spark, folder),
    )


def select_snapshot_file(files: DataFrame, explicit: str | None = None) -> str:
    """The file to process: ``explicit`` if it exists, else the greatest name; fails when none."""
    names = files.select("snapshot_file").distinct()
    if explicit is not None:
        if names.where(F.col("snapshot_file") == explicit).isEmpty():
            raise FileNotFoundError(f"snapshot file {explicit} does not exist")
        return explicit
    row = names.agg(F.max("snapshot_file").alias("m")).first()
    if row is None or row["m"] is None:
        raise FileNotFoundError("no snapshot file found")
    return row["m"]


def backfill_snapshots(
    spark: SparkSession, folder: str, root: str | None = None, loaded_at: dt.datetime | None = None
) -> DataFrame:
    """The fact after loading every unrecorded accepted snapshot file on top of the stored warehouse.

    The warehouse is started from the stored tables under ``root`` (a new
    folder in the shared checkpoint folder by default).
    """
    from petledger.session import run_dir

    wh = stored_warehouse(spark, folder, root or run_dir(spark, "warehouse"))
    load(wh, TB.snapshot_rows(spark, folder), loaded_at)
    return wh.animals()


def with_names(wh: Warehouse) -> DataFrame:
    """The fact with type, breed and shelter text in place of ids; unmatched ids give nulls."""
    out = wh.animals()
    for table, key in (("pet_types", "type_id"), ("breeds", "breed_id"), ("shelters", "shelter_id")):
        names = wh.table(table).dropDuplicates([key])
        out = lookup_join(out, names.drop("type_id") if table == "breeds" else names, [key], "left")
    return out.select(*[c for c in FACT_COLUMNS if c not in ("type_id", "breed_id", "shelter_id")], "type", "breed", *SHELTER_KEY)


def first_load(spark: SparkSession, folder: str, root: str | None = None, loaded_at: dt.datetime | None = None) -> DataFrame:
    """The fact, with names, of a warehouse built from the raw snapshot files alone."""
    from petledger.session import run_dir

    wh = Warehouse(spark, root or run_dir(spark, "warehouse"))
    load(wh, TB.snapshot_rows(spark, folder), loaded_at)
    return _fact_with_names(wh)


def withdraw_snapshot(spark: SparkSession, folder: str, snapshot_file: str | None = None, root: str | None = None) -> DataFrame:
    """The fact, with names, after a first load of all files and the withdrawal of one (the greatest name unless given)."""
    from petledger.session import run_dir

    wh, raw = Warehouse(spark, root or run_dir(spark, "warehouse")), TB.snapshot_rows(spark, folder)
    load(wh, raw)
    withdraw(wh, raw, select_snapshot_file(wh.ledger(), snapshot_file))
    return _fact_with_names(wh)


def reload_corrected_files(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The fact, with names, of the stored warehouse after files sent again under a loaded name were applied."""
    from petledger.session import run_dir

    wh = stored_warehouse(spark, folder, root or run_dir(spark, "warehouse"))
    reload_corrected(wh, TB.snapshot_rows(spark, folder))
    return _fact_with_names(wh)


def _fact_with_names(wh: Warehouse) -> DataFrame:
    return with_names(wh).select(*[c for c in H.HISTORY_COLUMNS if c != "line_no"])


def judge_files(names: DataFrame, lines: DataFrame, headers: DataFrame) -> DataFrame:
    """What is wrong with each file of ``names`` (snapshot_file), given its parsed lines and header.

    Adds ``reason`` (missing_columns, no_date, several_dates or null),
    ``missing_columns``, ``date_count`` and ``lines``, the number of its records.
    """
    dates = B.dates_per_file(lines.select("snapshot_file", "line_no", parse_date(F.col("snapshot_date")).alias("snapshot_date")))
    counts = lines.groupBy("snapshot_file").agg(F.count_distinct("line_no").alias("lines"))
    known = names.distinct().join(headers.distinct(), "snapshot_file", "left").join(dates, "snapshot_file", "left").join(counts, "snapshot_file", "left")
    missing = F.coalesce("missing", F.array(*map(F.lit, RAW_COLUMNS)))  # a file without any record
    reason = (
        F.when(F.size(missing) > 0, "missing_columns").when(F.col("date_count") > 1, "several_dates").when(~F.coalesce("accepted", F.lit(False)), "no_date")
    )
    return known.select(
        "snapshot_file", reason.alias("reason"), missing.alias("missing_columns"), "date_count", F.coalesce("lines", F.lit(0)).cast("long").alias("lines")
    )


def load_exports(wh: Warehouse, files: DataFrame, loaded_at: dt.datetime | None = None) -> LoadResult:
    """Load the CSV exports among ``files`` (file_name, content) that the ledger does not name, as one new version.

    Only the names of all files are read at first, and then the content of
    those to load. The result's ``refused`` has every refused file with its
    ``reason``: missing columns, or not exactly one snapshot date.
    """
    names = files.select(F.col("file_name").alias("snapshot_file")).where(F.col("snapshot_file").rlike(SNAPSHOT_NAME))
    pending = materialize(B.unloaded_files(names, wh.ledger()), "pending-files")
    # A list of names lets the source skip the content of all other files.
    wanted = F.col("file_name").isin([r["snapshot_file"] for r in pending.collect()])
    parsed, headers = parse_snapshots(content_lines(files.where(wanted)))
    lines = materialize(parsed, "export-lines")
    judged = materialize(judge_files(pending, lines, headers), "judged-files")
    result = load(wh, lines, loaded_at)
    reason = (
        F.when(F.col("reason") == "missing_columns", F.concat(F.lit("missing columns: "), F.array_join("missing_columns", ", ")))
        .when(F.col("reason") == "several_dates", F.concat("date_count", F.lit(" snapshot dates")))
        .otherwise("no snapshot date")
    )
    refused = judged.where("reason is not null").select("snapshot_file", reason.alias("reason"))
    for row in refused.collect():
        log.warning("refused %s: %s", row["snapshot_file"], row["reason"])
    return replace(result, refused=refused)


def load_export_folder(
    spark: SparkSession, folder: str, root: str | None = None, loaded_at: dt.datetime | None = None
) -> DataFrame:
    """The fact, with names, after loading the delivered CSV exports on top of the stored warehouse."""
    from petledger.session import run_dir

    wh = stored_warehouse(spark, folder, root or run_dir(spark, "warehouse"))
    load_exports(wh, TB.export_files(spark, folder), loaded_at)
    return _fact_with_names(wh)


def load_history(
    spark: SparkSession, folder: str, root: str | None = None, loaded_at: dt.datetime | None = None
) -> DataFrame:
    """Every animal on every day it was listed, with the day its row held until, after loading all pending files."""
    from petledger.session import run_dir

    wh = stored_warehouse(spark, folder, root or run_dir(spark, "warehouse"))
    stored = _fact_with_names(wh).where(F.col("snapshot_date").isNotNull())
    wh.start_history(stored.withColumn("line_no", F.lit(None).cast("long")))
    load(wh, TB.snapshot_rows(spark, folder), loaded_at)
    return H.periods(wh.history())


def load_snapshot(
    spark: SparkSession,
    folder: str,
    snapshot_file: str | None = None,
    root: str | None = None,
    loaded_at: dt.datetime | None = None,
    gate: bool = False,
) -> DataFrame:
    """The fact after loading one snapshot file (the greatest name unless given) once."""
    from petledger.session import run_dir

    raw = TB.snapshot_rows(spark, folder)
    chosen = select_snapshot_file(raw, snapshot_file)
    wh = stored_warehouse(spark, folder, root or run_dir(spark, "warehouse"))
    load(wh, raw.where(F.col("snapshot_file") == chosen), loaded_at, gate)
    return wh.animals()


def latest_adoptions_after_backfill(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Adopted animals per shelter name on the latest snapshot date, after a full backfill."""
    from petledger.operators.views import latest_adoptions_by_shelter
    from petledger.session import run_dir

    wh = stored_warehouse(spark, folder, root or run_dir(spark, "warehouse"))
    load(wh, TB.snapshot_rows(spark, folder))
    return latest_adoptions_by_shelter(wh.animals(), wh.table("shelters"))


def _load_sql(file_filter: str) -> str:
    from petledger.functions.keys import surrogate_id_sql
    from petledger.plans.cleaning import CLEAN_SNAPSHOT_SQL
    from petledger.plans.merging import ACCEPTED_FILES_SQL

    cols = ", ".join(FACT_COLUMNS)
    return f"""
WITH clean AS ({CLEAN_SNAPSHOT_SQL}),
pending AS (
  SELECT snapshot_file FROM ({ACCEPTED_FILES_SQL})
  WHERE snapshot_file NOT IN (SELECT snapshot_file FROM loaded_snapshots) AND {file_filter}
),
lines AS (SELECT * FROM clean WHERE snapshot_file IN (SELECT snapshot_file FROM pending)),
src AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY pet_id ORDER BY snapshot_file DESC, line_no DESC) AS rn
    FROM lines WHERE pet_id IS NOT NULL AND pet_id <> '') WHERE rn = 1
),
type_map AS (
  SELECT type, min(type_id) AS type_id FROM stored_pet_types GROUP BY type
  UNION ALL
  SELECT type, {surrogate_id_sql('pet_types', 'type')} FROM (SELECT DISTINCT type FROM lines WHERE type IS NOT NULL)
  WHERE type NOT IN (SELECT type FROM stored_pet_types)
),
breed_known AS (
  SELECT t.type, b.breed, min(b.breed_id) AS breed_id
  FROM stored_breeds b JOIN (SELECT DISTINCT type_id, type FROM stored_pet_types) t ON t.type_id = b.type_id
  GROUP BY t.type, b.breed
),
breed_map AS (
  SELECT * FROM breed_known
  UNION ALL
  SELECT type, breed, {surrogate_id_sql('breeds', 'type', 'breed')}
  FROM (SELECT DISTINCT type, breed FROM lines WHERE type IS NOT NULL AND breed IS NOT NULL) n
  WHERE NOT EXISTS (SELECT 1 FROM breed_known k WHERE k.type = n.type AND k.breed = n.breed)
),
shelter_known AS (
  SELECT shelter_name, city, state, min(shelter_id) AS shelter_id FROM stored_shelters
  GROUP BY shelter_name, city, state
),
new_shelters AS (
  SELECT shelter_name, city, state, {surrogate_id_sql('shelters', 'shelter_name', 'city', 'state')} AS shelter_id
  FROM (SELECT DISTINCT shelter_name, city, state FROM lines WHERE shelter_name IS NOT NULL) n
  WHERE NOT EXISTS (
    SELECT 1 FROM shelter_known k WHERE k.shelter_name IS NOT DISTINCT FROM n.shelter_name
      AND k.city IS NOT DISTINCT FROM n.city AND k.state IS NOT DISTINCT FROM n.state)
),
shelter_map AS (SELECT * FROM shelter_known UNION ALL SELECT * FROM new_shelters),
src_ids AS (
  SELECT s.pet_id, s.name, s.age, s.gender, s.size, s.status, s.date_arrived, s.adopted_date,
         tm.type_id, bm.breed_id, sm.shelter_id, s.snapshot_date, s.snapshot_file
  FROM src s
  LEFT JOIN type_map tm ON tm.type = s.type
  LEFT JOIN breed_map bm ON bm.type = s.type AND bm.breed = s.breed
  LEFT JOIN shelter_map sm ON sm.shelter_name IS NOT DISTINCT FROM s.shelter_name
   AND sm.city IS NOT DISTINCT FROM s.city AND sm.state IS NOT DISTINCT FROM s.state
),
fact AS (
  SELECT s.* FROM stored_animals t JOIN src_ids s ON t.pet_id = s.pet_id
  UNION ALL
  SELECT {cols} FROM stored_animals t WHERE t.pet_id NOT IN (SELECT pet_id FROM src_ids)
  UNION ALL
  SELECT {cols} FROM src_ids s WHERE s.pet_id NOT IN (SELECT pet_id FROM stored_animals)
)
"""


# Reference SQL (DuckDB): the fact after a backfill, with new facts using each natural
# key's smallest stored id, or the derived id for keys the warehouse did not have.
BACKFILL_SNAPSHOTS_SQL = _load_sql("TRUE") + "SELECT * FROM fact"

LOAD_SNAPSHOT_SQL = _load_sql("snapshot_file = (SELECT max(snapshot_file) FROM snapshot_rows)") + "SELECT * FROM fact"

# Reference SQL (DuckDB): loaded lines and stored rows by day, each until the animal's next day.
LOAD_HISTORY_SQL = (
    _load_sql("TRUE")
    + """, loaded AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY pet_id, snapshot_date ORDER BY snapshot_file DESC, line_no DESC) AS rn
    FROM lines WHERE pet_id <> '' AND snapshot_date IS NOT NULL) WHERE rn = 1
),
days AS (
  SELECT pet_id, name, age, gender, size, status, date_arrived, adopted_date, type, breed, shelter_name, city, state,
         snapshot_date, snapshot_file FROM loaded
  UNION ALL
  SELECT a.pet_id, a.name, a.age, a.gender, a.size, a.status, a.date_arrived, a.adopted_date, t.type, b.breed,
         s.shelter_name, s.city, s.state, a.snapshot_date, a.snapshot_file
  FROM stored_animals a
  LEFT JOIN (SELECT DISTINCT type_id, type FROM stored_pet_types) t ON t.type_id = a.type_id
  LEFT JOIN (SELECT DISTINCT breed_id, breed FROM stored_breeds) b ON b.breed_id = a.breed_id
  LEFT JOIN (SELECT DISTINCT shelter_id, shelter_name, city, state FROM stored_shelters) s ON s.shelter_id = a.shelter_id
  WHERE a.snapshot_date IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM loaded l WHERE l.pet_id = a.pet_id AND l.snapshot_date = a.snapshot_date)
),
ends AS (
  SELECT pet_id, snapshot_date, lead(snapshot_date) OVER (PARTITION BY pet_id ORDER BY snapshot_date) AS valid_to
  FROM (SELECT DISTINCT pet_id, snapshot_date FROM days)
)
SELECT d.*, e.valid_to FROM days d JOIN ends e ON e.pet_id = d.pet_id AND e.snapshot_date = d.snapshot_date
"""
)

LATEST_ADOPTIONS_AFTER_BACKFILL_SQL = (
    _load_sql("TRUE")
    + """, shelters AS (SELECT shelter_name, shelter_id FROM stored_shelters
                   UNION ALL SELECT shelter_name, shelter_id FROM new_shelters)
SELECT s.shelter_name, count(*) AS total_adoptions
FROM fact a JOIN shelters s ON s.shelter_id = a.shelter_id
WHERE a.snapshot_date = (SELECT max(snapshot_date) FROM fact) AND a.adopted_date IS NOT NULL
GROUP BY s.shelter_name ORDER BY total_adoptions DESC
"""
)


_NAMED = """pet_id, name, age, gender, size, status, date_arrived, adopted_date, type, CASE WHEN type IS NOT NULL THEN breed END AS breed,
       shelter_name, CASE WHEN shelter_name IS NOT NULL THEN city END AS city, CASE WHEN shelter_name IS NOT NULL THEN state END AS state,
       snapshot_date, snapshot_file"""


def _last_lines_sql(but_last: bool) -> str:
    from petledger.plans.cleaning import CLEAN_SNAPSHOT_SQL
    from petledger.plans.merging import ACCEPTED_FILES_SQL

    loaded = f"SELECT snapshot_file FROM ({ACCEPTED_FILES_SQL})"
    left = f"AND snapshot_file <> (SELECT max(snapshot_file) FROM ({loaded}))" if but_last else ""
    return f"""
SELECT {_NAMED} FROM (
  SELECT *, row_number() OVER (PARTITION BY pet_id ORDER BY snapshot_file DESC, line_no DESC) AS rn
  FROM ({CLEAN_SNAPSHOT_SQL}) WHERE pet_id <> '' AND snapshot_file IN ({loaded}) {left}
) WHERE rn = 1
"""


def _reload_sql() -> str:
    from petledger.plans.cleaning import CLEAN_SNAPSHOT_SQL
    from petledger.plans.merging import ACCEPTED_FILES_SQL

    return f"""
WITH places AS (SELECT snapshot_file, row_number() OVER (ORDER BY loaded_at, snapshot_file) AS seq FROM loaded_snapshots),
fixes AS (
  SELECT * FROM (
    SELECT c.*, p.seq, row_number() OVER (PARTITION BY pet_id ORDER BY p.seq DESC, line_no DESC) AS rn
    FROM ({CLEAN_SNAPSHOT_SQL}) c JOIN places p ON p.snapshot_file = c.snapshot_file
    WHERE pet_id <> '' AND c.snapshot_file IN (SELECT snapshot_file FROM ({ACCEPTED_FILES_SQL})))
  WHERE rn = 1
),
applied AS (
  SELECT * FROM fixes f WHERE NOT EXISTS (
    SELECT 1 FROM stored_animals a LEFT JOIN places p ON p.snapshot_file = a.snapshot_file
    WHERE a.pet_id = f.pet_id AND (p.seq IS NULL OR p.seq > f.seq))
)
SELECT {_NAMED} FROM (SELECT f.* FROM applied f LEFT JOIN stored_animals a ON a.pet_id = f.pet_id)
UNION ALL
SELECT a.pet_id, a.name, a.age, a.gender, a.size, a.status, a.date_arrived, a.adopted_date, t.type, b.breed,
       s.shelter_name, s.city, s.state, a.snapshot_date, a.snapshot_file
FROM stored_animals a
LEFT JOIN (SELECT DISTINCT type_id, type FROM stored_pet_types) t ON t.type_id = a.type_id
LEFT JOIN (SELECT DISTINCT breed_id, breed FROM stored_breeds) b ON b.breed_id = a.breed_id
LEFT JOIN (SELECT DISTINCT shelter_id, shelter_name, city, state FROM stored_shelters) s ON s.shelter_id = a.shelter_id
WHERE a.pet_id NOT IN (SELECT pet_id FROM applied)
"""


# Reference SQL (DuckDB): each animal's last line in the files that are loaded in the end.
FIRST_LOAD_SQL = _last_lines_sql(but_last=False)
WITHDRAW_SNAPSHOT_SQL = _last_lines_sql(but_last=True)
RELOAD_CORRECTED_FILES_SQL = _reload_sql()
