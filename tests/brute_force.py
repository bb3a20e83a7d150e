"""Brute-force reference implementations for distributed logic that SQL cannot express."""

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from itertools import groupby

import numpy as np

from daybook.specs import TableSpec
from daybook.sql_checks import load_statement
from tests.support import run_sql

_PARSERS = {"string": str, "bigint": int, "double": float, "ts": datetime.fromisoformat}


def merge_sequentially(
    target_rows: Iterable[tuple],
    batches: Iterable[Sequence[tuple]],
    key: Callable[[tuple], tuple],
) -> tuple[list[tuple], list[int]]:
    """Apply one `MERGE` per batch and return the final rows and the indices of rejected batches."""
    table, rejected_indices = list(target_rows), []
    for batch_index, batch in enumerate(batches):
        existing_keys = {key(row) for row in table if None not in key(row)}
        updates = [row for row in batch if key(row) in existing_keys]
        updates_by_key = {key(row): row for row in updates}
        if len(updates_by_key) < len(updates):
            rejected_indices.append(batch_index)
            continue
        table = [updates_by_key.get(key(row), row) for row in table]
        table += [row for row in batch if key(row) not in existing_keys]
    return table, rejected_indices


def table_after_deliveries(folder: str, spec: TableSpec) -> list[tuple]:
    """Return the rows of an exported table after merging its valid deliveries in arrival order."""
    target_rows = []
    if spec.name not in ("admins", "vouchers"):
        _, rows = run_sql(folder, f"SELECT DISTINCT * FROM db_{spec.name}")
        target_rows = [
            tuple(
                v.replace(microsecond=0) if isinstance(v, datetime) else v for v in row
            )
            for row in rows
        ]
    _, records = run_sql(
        folder,
        f"SELECT arrived_at, file_path, fields FROM ({load_statement('sound_records')})"
        f" WHERE table_name = '{spec.name}' ORDER BY arrived_at, file_path, record_no",
    )
    parsers = [_PARSERS[dtype] for dtype in spec.columns.values()]
    batches = [
        [
            tuple(f and parse(f) for parse, f in zip(parsers, fields))
            for *_, fields in delivery
        ]
        for _, delivery in groupby(records, key=lambda record: record[:2])
    ]
    table, _ = merge_sequentially(
        target_rows, batches, key=lambda row: row[: len(spec.key)]
    )
    column_mask = [name not in spec.withheld for name in spec.columns]
    return [
        tuple(value for value, keep in zip(row, column_mask) if keep) for row in table
    ]


def exact_page_rank(edges: Sequence[tuple], damping: float = 0.85) -> dict:
    """Compute the PageRank stationary distribution by solving its linear system."""
    nodes = {
        node: index
        for index, node in enumerate({end for edge in edges for end in edge})
    }
    out_degree = Counter(source for source, _ in edges)
    transition_matrix = np.zeros((len(nodes), len(nodes)))
    for source, target in edges:
        transition_matrix[nodes[target], nodes[source]] += damping / out_degree[source]
    scores = np.linalg.solve(
        np.eye(len(nodes)) - transition_matrix, np.ones(len(nodes))
    )
    return dict(zip(nodes, scores / scores.sum()))


def area_under_roc(labels: Sequence[bool], probabilities: Sequence[float]) -> float:
    labels = np.array(labels)
    probabilities = np.array(probabilities)
    margins = probabilities[labels][:, None] - probabilities[~labels]
    return float(np.mean((np.sign(margins) + 1) / 2))


def split_into_records(text: str) -> list[str]:
    """Split newline-terminated CSV text into records."""
    records, state = [""], "field start"
    for char in text.removesuffix("\n"):
        if state == "quoted":
            state = "just closed" if char == '"' else state
        elif char == '"' and state != "plain":
            state = "quoted"
        else:
            state = "field start" if char in ",\n" else "plain"
        if char == "\n" and state != "quoted":
            records.append("")
        else:
            records[-1] += char
    return records
