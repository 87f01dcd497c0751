"""Generate a dirty copy of the tables with skewed keys, nulls, duplicates, zero ids and corrupted arrays."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from premium_ledger.schemas import BUSINESS_TABLES

NON_NULLABLE_COLUMNS = {
    "desk_requests": {"id", "kind", "created_at"},
    "staging": {"id", "created_at", "policy_number", "processed_flag"},
    "accepted": {"id", "created_at"},
    "policies": {"id"},
    "parties": {"id"},
    "vouchers": {"id", "installment_id"},
    "gl_transactions": {"id", "created_at"},
    "gl_lines": {"trn_id", "serial"},
    "invoices": set(BUSINESS_TABLES["invoices"].columns),
    "collections": {"id", "serial", "status", "status_date", "created_at"},
    "commission_rules": set(),
    "ledger_setup": {"kind"},
}
SKEWED_COLUMNS = {
    "desk_requests": ["policy_number", "collection_ref"],
    "staging": ["policy_number", "created_at"],
    "accepted": ["policy_number", "collection_id"],
    "policies": ["agent_id", "acc_customer_id"],
    "vouchers": ["policy_id", "trn_id"],
    "gl_transactions": ["collection_id", "journal_no"],
    "gl_lines": ["customer_id", "agent_id"],
    "invoices": ["customer_id"],
    "collections": ["policy_number", "created_at"],
}
TABLES_ALLOWING_DUPLICATES = {
    "desk_requests",
    "gl_lines",
    "commission_rules",
    "ledger_setup",
}


def _corrupt_value(value, rng: random.Random, nullable: bool):
    draw = rng.random()
    if value is None or (nullable and draw < 0.02):
        return None
    if isinstance(value, dict):
        return {name: _corrupt_value(field, rng, True) for name, field in value.items()}
    if isinstance(value, list):
        entries = [
            _corrupt_value(entry, rng, True)
            for entry in value + value[:1] * (draw < 0.2)
        ]
        return rng.sample(entries, len(entries))
    if isinstance(value, datetime) and draw < 0.3:
        return value + timedelta(microseconds=rng.randrange(1_000_000))
    if nullable and draw < 0.03 and isinstance(value, (int, str)):
        return type(value)()
    return value


def write_dirty_copy(source_dir: str, target_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    for name in BUSINESS_TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = [
            {
                key: _corrupt_value(value, rng, key not in NON_NULLABLE_COLUMNS[name])
                for key, value in row.items()
            }
            for row in table.to_pylist()
        ]
        for column in SKEWED_COLUMNS.get(name, []):
            populated_rows = [row for row in rows if row[column]]
            hot_key = rng.choice(populated_rows)[column]
            for row in rng.sample(populated_rows, len(populated_rows) // 3):
                row[column] = hot_key
        if name == "desk_requests":
            rows = list({row["id"]: row for row in rows}.values())
        if name in TABLES_ALLOWING_DUPLICATES:
            rows += rng.sample(rows, len(rows) // 10)
        else:
            rng.choice(rows)[table.schema.names[0]] = 0
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)
