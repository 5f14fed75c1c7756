import numpy as np

from cityvane.llm.shards import ShardedCorpus, pack_local_spans
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_corpus_df,
    make_duplicate_heavy_rows,
)
from tests.support import assert_rows_equal


def test_duplicate_rows_do_not_cause_shard_skew(spark):
    def emit_no_spans(shard):
        yield pack_local_spans(shard.address, np.zeros(0), np.zeros(0))

    def count_shard_rows(shard):
        return {"held": np.full(len(shard.ids), len(shard.ids))}

    docs_df = create_corpus_df(spark, make_duplicate_heavy_rows())
    shards = ShardedCorpus(docs_df, shard_bytes=2000)
    annotated_df = shards.annotate(
        shards.scan(emit_no_spans), count_shard_rows, "held long"
    )
    assert annotated_df.columns == [*docs_df.columns, "held"]
    rows = annotated_df.collect()
    assert max(row.held for row in rows) <= 10
    assert_rows_equal(
        [row[:-1] for row in rows],
        [(*row, *CONFLICTING_COLUMNS) for row in make_duplicate_heavy_rows()],
    )
