"""Test helpers for building small study datasets and comparing results."""

import json
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from kilotrace import catalog
from kilotrace.operators import crowds
from kilotrace.sources.tables import GPS_COLUMNS, INDIVIDUAL_COLUMNS, TRIP_COLUMNS

MONDAY = datetime(2025, 3, 24)
KM_PER_DEGREE = 6371 * math.pi / 180


def _string_fields(*names: str) -> dict[str, pa.DataType]:
    return dict.fromkeys(names, pa.string())


_TIMESTAMP_TYPE = pa.timestamp("us")
_DOUBLE_TYPE = pa.float64()
ARROW_SCHEMAS = {
    "individuals": _string_fields(*INDIVIDUAL_COLUMNS),
    "trips": _string_fields(*TRIP_COLUMNS),
    "gps_points": {
        **_string_fields("file_name", *GPS_COLUMNS),
        "received_at": _TIMESTAMP_TYPE,
    },
    "gps_uploads": {
        "upload_id": pa.int64(),
        **_string_fields("file_name"),
        "received_at": _TIMESTAMP_TYPE,
        **_string_fields("csv_text"),
    },
    "trip_corrections": {
        "change_id": pa.int64(),
        "edited_at": _TIMESTAMP_TYPE,
        **_string_fields("change_kind", *TRIP_COLUMNS),
    },
    "areas": {
        **_string_fields("area_code", "area_name", "district"),
        "centre_lat": _DOUBLE_TYPE,
        "centre_lon": _DOUBLE_TYPE,
        "boundary": pa.list_(pa.struct({"lat": _DOUBLE_TYPE, "lon": _DOUBLE_TYPE})),
    },
    "factor_sets": {**_string_fields("scenario", "category"), "g_per_km": _DOUBLE_TYPE},
}


def write_table(path: Path, table: str, rows: Sequence[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), pa.schema(ARROW_SCHEMAS[table])), path
    )


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write a study's raw tables as Parquet. Omitted tables are written empty."""
    for table in ARROW_SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, ()))
    return str(folder)


def at(seconds: float) -> datetime:
    return MONDAY + timedelta(seconds=seconds)


def make_person(id: str | None, **overrides: str | None) -> dict:
    defaults = {
        "gps_record": "True",
        "age": "40",
        "sex": "F",
        "nb_car": "1",
        "nbpers_house": "2",
        "weight_indiv": "100",
    }
    return {"id": id, **defaults, **overrides}


def make_trip(
    id: str | None,
    tripkey: str | None,
    start_s: int,
    end_s: int,
    *modes: str | None,
    **overrides,
) -> dict:
    """Build a trip diary row. ``modes`` is the main mode followed by the leg modes, which default to the main mode."""
    main_mode, *legs = modes or ("TAXI",)
    date_o, time_o = str(at(start_s)).split()
    date_d, time_d = str(at(end_s)).split()
    return {
        **{
            "id": id,
            "tripkey": tripkey,
            "id_trip_days": "1",
            "weight_day": "10",
            "main_mode": main_mode,
        },
        **{"date_o": date_o, "time_o": time_o, "date_d": date_d, "time_d": time_d},
        **{
            f"mode_{leg_number}": leg
            for leg_number, leg in enumerate(legs or [main_mode], start=1)
        },
        **overrides,
    }


def make_fix(
    id: str, second: int, lat: float, lon: float, speed: float = 10.0, **overrides
) -> dict:
    return {
        "file_name": f"{id}.csv",
        "local_datetime": str(at(second)),
        "latitude": repr(lat),
        "longitude": repr(lon),
        "speed": repr(speed),
        "valid": "Y",
        "received_at": at(second + 60),
        **overrides,
    }


def haversine(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (lat1, lon1, lat2, lon2))
    half_chord_sq = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6371 * math.asin(min(1.0, math.sqrt(half_chord_sq)))


def run_queries_concurrently(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, Future]:
    """Return a future of each query's Arrow table. Queries run concurrently because small jobs leave cores idle."""
    queries = catalog.queries()
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), queries[name]
            )
            for name in names
        }


def run_duckdb_query(name: str, data_dir: str) -> pa.Table:
    """Run a query's equivalent SQL in DuckDB and return the result."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in ARROW_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(catalog.equivalent_sql(name)))


def get_duckdb_rows(name: str, data_dir: str) -> list[dict]:
    return run_duckdb_query(name, data_dir).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: DataFrame | Iterable[dict]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance of 1e-9."""
    actual, expected = (_sort_rows(rows) for rows in (actual, expected))
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _is_close(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _sort_rows(rows: DataFrame | Iterable[dict]) -> list[dict]:
    def sort_key(row: dict) -> tuple:
        values = [row[name] for name in sorted(row)]
        non_floats = [repr(value) for value in values if not isinstance(value, float)]
        return non_floats, [
            float(f"{value:.11g}") for value in values if isinstance(value, float)
        ]

    return sorted(
        collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=sort_key
    )


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def crowded_everywhere():
    """Force nearly every slice to be treated as skewed and split into chunks of one or two points."""
    with pytest.MonkeyPatch.context() as patch:
        for name, value in {
            "_crowded_draws": lambda *sizes: 2,
            "_SAMPLE_RATE": 0.6,
            "_MASS_DRAWS": 2,
        }.items():
            patch.setattr(crowds, name, value)
        yield


@contextmanager
def rows_moved(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Count the block's ``tasks`` and rows ``read``, ``shuffled`` and ``written``, using an event log in ``folder``."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm
    metrics = Counter()
    folder.mkdir()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "events").read_bytes().splitlines():
        if task_metrics := json.loads(line).get("Task Metrics"):
            metrics["tasks"] += 1
            metrics["read"] += task_metrics["Input Metrics"]["Records Read"]
            metrics["shuffled"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics["written"] += task_metrics["Output Metrics"]["Records Written"]
