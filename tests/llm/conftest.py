"""Fixtures for sample tables with injected nulls and duplicates."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

# Output and intermediate column names used by the operators, some with different casing.
CONFLICTING_COLUMN_NAMES = (
    "abuse at base_failed cell component_id content Copies count decoded digest dim fingerprint "
    "first_id hash held_out HOST kept label level lines lot n_lines n_removed n_tokens N_Words "
    "node path payload predicted query_id rank row rule Score site size source_size stratum taken "
    "target text_key tie tokens verdict weight witness _lookup_source"
).split()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """The smallest sample, with nulls injected in every column and duplicate rows and IDs."""
    folder = tmp_path_factory.mktemp("odd")
    rng = random.Random(0)
    for name in ("documents", "pages", "embeddings", "labels"):
        table = pq.read_table(f"{os.environ['TEST_DATA_DIR']}/sf0.001/{name}.parquet")
        id_column = table.column_names[0]
        rows = [
            {column: value for column, value in row.items() if rng.random() > 0.03}
            for row in table.to_pylist()
        ]
        rows += rng.sample(rows, 8) + [
            row | {id_column: 20} for row in rng.sample(rows, 3)
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="session")
def no_rows_dir(tmp_path_factory: pytest.TempPathFactory, odd_dir: str) -> str:
    """Empty tables with the same schemas as those in `odd_dir`."""
    folder = tmp_path_factory.mktemp("no_rows")
    for name in os.listdir(odd_dir):
        pq.write_table(pq.read_schema(f"{odd_dir}/{name}").empty_table(), folder / name)
    return str(folder)


@pytest.fixture(scope="session")
def clashing_dir(tmp_path_factory: pytest.TempPathFactory, odd_dir: str) -> str:
    """The `odd_dir` tables plus a map column, which Spark cannot compare, per conflicting name."""
    folder = tmp_path_factory.mktemp("clashing")
    for name in os.listdir(odd_dir):
        table = pq.read_table(f"{odd_dir}/{name}")
        map_values = pa.array(
            [{"mine": 1}] * table.num_rows, pa.map_(pa.string(), pa.int32())
        )
        for column in sorted({*CONFLICTING_COLUMN_NAMES} - {*table.column_names}):
            table = table.append_column(column, map_values)
        pq.write_table(table, folder / name)
    return str(folder)
