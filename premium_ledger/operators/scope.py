"""Prune large tables to the rows related to a set of keys.

A daily queue is tiny compared with years of ledger history. When its keys are few enough to broadcast,
each large table is scanned once and filtered map-side, so only matching rows are shuffled. Above that
threshold, filtering is left to the downstream joins.
"""

from collections import ChainMap
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premium_ledger.operators.keyed import semi_join
from premium_ledger.session import pin, run_concurrently
from premium_ledger.sources.tables import KeyFilter, Tables, read_filtered

MAX_BROADCAST_KEYS = 2_000_000

# The join key that links each table to a journal.
JOURNAL_KEYS = {"gl_transactions": "id", "gl_lines": "trn_id", "invoices": "trn_id"}
# Pricing and posting never read these columns, so they are dropped early.
UNUSED_COLUMNS = {
    "policies": ["subjects", "issue_date"],
    "gl_lines": [
        "dr_cr",
        "customer_id",
        "currency",
        "exrate",
        "amount",
        "amount_lc",
        "journal_date",
    ],
}


def _filter_by_keys(rows: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    return rows.join(
        F.broadcast(keys_df.toDF("wanted")), key == F.col("wanted"), "left_semi"
    )


def id_sieve(ids: DataFrame) -> KeyFilter | None:
    """Build a key filter from a single column of integer ``ids``, or None if there are too many to broadcast."""
    count, min_id, max_id = ids.agg(F.count("*"), F.min(ids[0]), F.max(ids[0])).first()
    if count > MAX_BROADCAST_KEYS:
        return None
    # Matching rows tend to be recent, so the range predicate lets the scan skip old row groups.
    return lambda rows, key: _filter_by_keys(
        rows.filter(F.col(key).between(min_id, max_id)), F.col(key), ids
    )


def number_sieve(requests: DataFrame) -> KeyFilter | None:
    """Build a key filter for the policy numbers in ``requests``, or None if there are too many to broadcast.

    The filter broadcasts hashes, whose size is fixed regardless of the policy number's length. A single
    policy number is pushed down to the scan as an equality predicate instead.
    """
    policy_number = F.col("policy_number")
    count, min_number, max_number = requests.agg(
        F.count(policy_number), F.min(policy_number), F.max(policy_number)
    ).first()
    if min_number == max_number:
        return lambda rows, key: rows.filter(F.col(key) == F.lit(min_number))
    if count > MAX_BROADCAST_KEYS:
        return None
    hashes = requests.filter(policy_number.isNotNull()).select(
        F.xxhash64(policy_number)
    )
    return lambda rows, key: _filter_by_keys(rows, F.xxhash64(key), hashes)


def _materialize_filtered(
    tables: Tables, name: str, key: str, sieve: KeyFilter
) -> DataFrame:
    """Read a table through the key filter, rebalance it into few partitions and materialize it."""
    filtered = read_filtered(tables, name, key, sieve).drop(
        *UNUSED_COLUMNS.get(name, [])
    )
    return pin(filtered.hint("rebalance", F.col(filtered.columns[0])))


def _load_policy_journals(
    policies: DataFrame, tables: Tables, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Load the vouchers of ``policies`` and their related rows in the named tables.

    A table is omitted from the result if there are too many keys to broadcast.
    """
    if not (policy_id_filter := id_sieve(policies.select("id"))):
        return {}
    pruned_tables = {
        "vouchers": _materialize_filtered(
            tables, "vouchers", "policy_id", policy_id_filter
        )
    }
    if trn_id_filter := id_sieve(pruned_tables["vouchers"].select("trn_id")):
        scans = (
            partial(
                _materialize_filtered, tables, name, JOURNAL_KEYS[name], trn_id_filter
            )
            for name in names
        )
        pruned_tables.update(zip(names, run_concurrently(policies.sparkSession, scans)))
    return pruned_tables


def prune_register(tables: Tables, requests: DataFrame) -> Tables:
    """Prune ``tables`` to a superset of the requested policies (with all columns) and their billed parties."""
    if not (number_filter := number_sieve(requests)):
        return tables
    policies = pin(read_filtered(tables, "policies", "policy_number", number_filter))
    parties = read_filtered(
        tables, "parties", "id", id_sieve(policies.select("acc_customer_id"))
    )
    return ChainMap({"policies": policies, "parties": parties}, tables)


def prune_to_collections(tables: Tables, collections: DataFrame, *names: str) -> Tables:
    """Return the named tables, pruned to a superset of the rows for the given ``collection_id`` values."""
    id_filter = id_sieve(collections.select("collection_id"))
    key_columns = {
        name: "id" if name == "collections" else "collection_id" for name in names
    }
    return {
        name: read_filtered(tables, name, key, id_filter)
        for name, key in key_columns.items()
    }


def prune_to_policy_numbers(
    tables: Tables,
    requests: DataFrame,
    ledger_tables: Sequence[str] = tuple(JOURNAL_KEYS),
) -> Tables:
    """Prune ``tables`` to a superset of the requested policies and their parties, acceptances and journals."""
    # Opening a table blocks on file listing, so open them all while the policy numbers are being counted.
    required_tables = (
        "policies",
        "vouchers",
        "accepted",
        "parties",
        "commission_rules",
        *ledger_tables,
    )
    number_filter, *_ = run_concurrently(
        requests.sparkSession,
        [
            partial(number_sieve, requests),
            *(partial(tables.get, name) for name in required_tables),
        ],
    )
    if not number_filter:
        return ChainMap(
            {"policies": semi_join(tables["policies"], requests, "policy_number")},
            tables,
        )
    policies = _materialize_filtered(tables, "policies", "policy_number", number_filter)
    party_ids = policies.select(
        F.explode(F.array("customer_id", "acc_customer_id", "agent_id"))
    )
    journal_tables, party_filter = run_concurrently(
        requests.sparkSession,
        [
            partial(_load_policy_journals, policies, tables, ledger_tables),
            partial(id_sieve, party_ids),
        ],
    )
    return ChainMap(
        {
            "policies": policies,
            "accepted": read_filtered(
                tables, "accepted", "policy_number", number_filter
            ),
            "parties": read_filtered(tables, "parties", "id", party_filter),
        },
        journal_tables,
        tables,
    )
