"""The daily ingest job: landed responses to the sales table, quarantine and report.

Responses are deduplicated, parsed and validated once; the parsed frame is
staged in the checkpoint folder because three outputs read it.  Every output
is written under the load id, so a replay of the same load overwrites its own
rows and never doubles them.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premia import session as ss
from premia.sources import responses as rs
from premia.sources import sinks

SALES_SCHEMA = (
    "id string, sold_at timestamp, price int, market_hash_name string, def_index int, paint_index int, "
    "paint_seed bigint, float_value float, is_stattrak boolean, is_souvenir boolean, rarity smallint, "
    "wear_name string, stickers array<struct<sticker_id:bigint,slot:smallint,name:string,ref_price:int,"
    "ref_qty:bigint>>, keychain_id bigint, keychain_pattern bigint, keychain_name string, "
    "keychain_ref_price int, fade_pct float, fade_rank bigint, fade_type string, blue_gem string, "
    "ref_base_price int, ref_float_factor float, ref_predicted_price int, ref_quantity bigint, "
    "ref_keychain_price int, _ingested_at timestamp, _snapshot_date date, src_response_id bigint, src_pos int")
QUARANTINE_SCHEMA = "response_id bigint, error string, raw string, quarantined_at timestamp"
REPORT_SCHEMA = "response_id bigint, market_hash_name string, paint_index int, status string, rows_inserted bigint"


@dataclass(frozen=True)
class IngestTables:
    """Locations of the tables the ingest job maintains."""
    sales: str
    quarantine: str
    report: str

    @classmethod
    def under(cls, root: str) -> "IngestTables":
        return cls(f"{root}/sales", f"{root}/quarantine", f"{root}/ingest_report")


def time_literal(t: datetime) -> Column:
    """A timestamp literal with microsecond precision, independent of the session zone."""
    epoch_us = int(round(t.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(epoch_us))


def load_id_for(t: datetime) -> str:
    """Load id of a batch load at time ``t``: loads at the same time replace each other."""
    return "T" + t.strftime("%Y%m%dT%H%M%S%f")


def parsed_responses(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Distinct responses with snapshot date, parsed sales and load decision."""
    return rs.parse_responses(rs.with_snapshot_date(rs.distinct_responses(responses), runs))


def run_ingest(responses: DataFrame, runs: DataFrame, ingested_at: datetime, tables: IngestTables,
               load_id: str | None = None) -> str:
    """Validate, flatten and append one load; write its quarantine and report rows.

    Returns the load id the rows were written under.
    """
    load_id = load_id or load_id_for(ingested_at)
    t = time_literal(ingested_at)
    parsed = ss.stage(parsed_responses(responses, runs), "parsed-responses")
    sinks.append_sales(rs.flatten_sales(parsed, t), tables.sales, load_id)
    sinks.write_load(rs.quarantine_records(parsed, t), tables.quarantine, [], load_id)
    sinks.write_load(rs.ingest_report(parsed), tables.report, [], load_id)
    return load_id


def loaded_rows(spark, tables: IngestTables, load_id: str) -> DataFrame:
    """The sales rows of one load, read back from the sales table."""
    cols = [c.split(" ")[0] for c in _split_schema(SALES_SCHEMA)]
    return sinks.read_load(spark, tables.sales, load_id, cols, SALES_SCHEMA)


def _split_schema(schema: str) -> list[str]:
    parts, depth, cur = [], 0, ""
    for ch in schema:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append(cur.strip())
            cur = ""
        else:
            cur += ch
    parts.append(cur.strip())
    return parts


def schema_columns(schema: str) -> list[str]:
    return [p.split(" ")[0] for p in _split_schema(schema)]
