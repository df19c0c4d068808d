"""Results must be unchanged when a task fails partway through and is retried."""

import random

import pytest

from boxsift.functions.python import make_udf
from boxsift.llm.jaccard_join import near_duplicate_groups
from boxsift.llm.packing import pack_documents
from boxsift.llm.queries import PACKING_TOKENIZER
from boxsift.llm.sharding import shard_documents
from boxsift.llm.tables import resolve_tokenizer_path
from boxsift.sources.scratch import materialize
from tests.llm.corpus import documents, apply_random_edits, generate_text
from tests.support import collect_sorted_rows
from tests.test_lost_tasks import crash_on_first_attempt

OPERATORS = {
    "sharding": lambda docs: shard_documents(docs, 3),
    "packing": lambda docs: pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), 64
    ),
    "jaccard_join": near_duplicate_groups,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retry_does_not_change_result(spark, tmp_path, as_if_large, name):
    rng = random.Random(0)
    texts = [
        apply_random_edits(rng, text, 1)
        for text in [generate_text(rng, 150) for _ in range(20)] * 3
    ]
    docs = materialize(documents(spark, enumerate(texts)))
    flaky_docs = docs.withColumn(
        "text",
        make_udf(crash_on_first_attempt(str, texts[40], tmp_path / "died"), "string")(
            "text"
        ),
    )
    assert (
        collect_sorted_rows(OPERATORS[name](flaky_docs))
        == collect_sorted_rows(OPERATORS[name](docs))
        and (tmp_path / "died").exists()
    )
