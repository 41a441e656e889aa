"""What Python workers keep between tasks."""

import pyarrow as pa

from strata.llm.ngram_join import TEXTS_AT_ONCE, _portions, _word_hashes
from strata.llm.tables import once_per_worker


def test_a_worker_keeps_one_value():
    made = []
    make = lambda name: lambda: made.append(name) or name
    for name in ("a", "a", "b", "b", "a"):
        assert once_per_worker(name, make(name)) == name
    assert made == ["a", "b", "a"]


def test_similarity_join_holds_few_texts_at_once():
    texts = pa.RecordBatch.from_pydict({"text": [str(i) for i in range(2 * TEXTS_AT_ONCE + 5)]})
    portions = list(_portions(iter([texts, texts.slice(0, 3), texts.slice(0, 0)])))
    assert [p.num_rows for p in portions] == [TEXTS_AT_ONCE, TEXTS_AT_ONCE, 5, 3]
    assert pa.Table.from_batches(portions[:3]) == pa.Table.from_batches([texts])


def test_similarity_join_replaces_what_another_operator_kept():
    once_per_worker("model", list)
    _word_hashes()
    assert once_per_worker("model", lambda: "made again") == "made again"
