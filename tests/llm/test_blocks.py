from __future__ import annotations

from threading import Event

import numpy as np
import pyarrow as pa
import pytest

from carelake.llm.blocks import (
    pack_messages,
    prefetch_batches,
    rebatch,
    unpack_messages,
)


def test_rebatch_groups_rows_by_size_and_preserves_order():
    batches = [
        pa.record_batch({"text": texts})
        for texts in (["aaaa", None], ["bbbb", "c" * 50, "d"])
    ]
    assert [table["text"].to_pylist() for table in rebatch(batches, 10)] == [
        ["aaaa", None, "bbbb"],
        ["c" * 50],
        ["d"],
    ]


@pytest.mark.parametrize("phrases", [b"", b"one two three four five"])
def test_pack_messages_groups_by_address_and_preserves_order(phrases):
    items = pa.table(
        {
            "word": pa.array([b"one", b"", b"three"], pa.large_binary()),
            "number": [1, 2, 3],
        }
    )
    messages = pack_messages(items, np.array([9, 4, 9]), phrases)
    assert messages["address"].to_pylist() == [4, 9]
    assert unpack_messages(messages, items.schema, phrases) == items.take([1, 0, 2])


def test_prefetch_drains_input_while_consumer_is_blocked_and_propagates_errors():
    drained, numbers = Event(), []

    def generate_batches():
        yield from (pa.record_batch({"number": [number]}) for number in range(5))
        drained.set()
        raise OSError("connection lost")

    with pytest.raises(OSError, match="connection lost"):
        for batch in prefetch_batches(generate_batches(), patience=0.01):
            assert drained.wait(10)
            numbers += batch["number"].to_pylist()
    assert numbers == [0, 1, 2, 3, 4]
