import math
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cartlake.llm.vector_search import RunningTopK, search_index, write_index
from tests.llm import brute_force
from tests.llm.corpus import documents
from tests.support import make_arrow_table, values

WHOLE, REAL = (
    f"vec_id BIGINT, embedding ARRAY<{element_type}>"
    for element_type in ("BIGINT", "DOUBLE")
)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("bits", "largest"), [(1, 2), (8, 130), (5, 2**29)])
def test_search_matches_brute_force_with_ties_and_duplicates(
    spark, tmp_path, bits, largest
):
    rng = np.random.default_rng(bits)
    matrix = rng.integers(-largest, largest, (400, 6))
    matrix[::3] = matrix[0]
    rows = list(zip(rng.permutation(400).tolist(), matrix.tolist()))
    write_index(documents(spark, rows, WHOLE), str(tmp_path), bits, page_components=300)
    neighbours_df = search_index(
        str(tmp_path), documents(spark, rows[:40], WHOLE), k=7, block_bytes=3000
    )
    assert values(neighbours_df) == brute_force.compute_top_k_scores(rows, rows[:40], 7)


def test_handles_edge_case_vectors_and_skips_invalid_rows(spark, tmp_path):
    valid_rows = [
        (1, [1.0, 0.5]),
        (2, [2.0]),
        (2, [2.0]),
        (3, []),
        (4, [0.25] * 5000),
        (5, [-1e100, 0.0]),
    ]
    invalid_rows = [
        (None, [9.0]),
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan]),
        (9, [math.inf, 1.0]),
    ]
    vectors = documents(spark, valid_rows + invalid_rows, REAL)
    expected = brute_force.compute_top_k_scores(
        valid_rows, dict(valid_rows).items(), 20
    )
    index_dir = str(tmp_path / "an index")
    write_index(vectors, index_dir)
    assert values(search_index(index_dir, vectors, k=20)) == expected
    with pytest.raises(FileExistsError):
        write_index(vectors, index_dir)


@pytest.mark.parametrize("queries", [1, 20])
def test_score_bounds_prune_most_exact_vector_reads(spark, tmp_path, queries):
    matrix = np.random.default_rng(0).normal(size=(6000, 32))
    rows = list(enumerate(matrix.tolist()))
    write_index(documents(spark, rows, REAL), str(tmp_path))
    top_k = RunningTopK(make_arrow_table(REAL, rows[:queries]), k=10, number=np.float64)
    bytes_read = 0
    for page in pq.read_table(tmp_path / "approximations").to_struct_array():
        with pa.OSFile(str(tmp_path / page["file"].as_py())) as file:
            file_spy = Mock(wraps=file)
            top_k.visit(page, file_spy)
        bytes_read += sum(call.args[0] for call in file_spy.read_at.call_args_list)
    assert top_k.as_batch()["vec_id"].to_pylist() == [
        row[2] for row in brute_force.compute_top_k_scores(rows, rows[:queries], 10)
    ]
    assert top_k.vectors_read < 0.05 * queries * len(rows)
    assert 0 < bytes_read < 0.05 * queries * matrix.nbytes
