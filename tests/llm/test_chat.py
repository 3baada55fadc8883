"""Exact round-trip tests for chat formatting. All turns and URIs are synthetic."""

import random
from hashlib import sha256
from itertools import groupby

from pyspark.sql import functions as F

from feedmart.llm import chat
from feedmart.llm.corpus import Corpus
from feedmart.llm.queries import chat_digests
from tests.comparing import collect_sorted
from tests.llm.building import read_table_rows, with_conflicting_columns

TEXT_SCHEMA = "conv_id bigint, turn int, role string, text string"
PARTS_SCHEMA = f"conv_id bigint, turn int, role string, parts array<{chat.PART}>"
FRAGMENTS = (
    *chat.CONTROL_STRINGS,
    chat.BODY_START,
    "<|image:1|>",
    "&lt;",
    "&amp;",
    "&lsqb;",
    "&",
    "lt;",
    "<",
    "</",
    "s>",
    "|",
    "[",
    "[/IN",
    "ST]",
    "\n",
    "\\",
    "$1",
    "é",
    "😀",
    " ",
    "a",
)


def make_text_messages(spark, rows):
    messages = spark.createDataFrame(rows, TEXT_SCHEMA)
    return messages.withColumn("parts", chat.text_parts(F.col("text")))


def parse_segments(segments):
    formatted = F.col("formatted")
    return (
        segments.orderBy("conv_id", "segment")
        .select(
            chat.parse_turns(formatted).alias("turns"),
            chat.extract_loss_texts(formatted, F.col("loss_spans")).alias("trained"),
            "formatted",
        )
        .collect()
    )


def test_attachments_become_placeholders_in_order(spark):
    question = [
        {"kind": "text", "text": "See 😀"},
        {"kind": "image", "uri": "img://cat", "width": 56, "height": 57},
        {"kind": "text", "text": " and "},
        {"kind": "audio", "uri": "wav://purr", "seconds": 1.5},
    ]
    answer = [
        {"kind": "document", "uri": "pdf://cats", "pages": 2},
        {"kind": "text", "text": "Ok."},
    ]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question)]
    messages = spark.createDataFrame(rows, PARTS_SCHEMA)
    row = chat.format_chats(messages).first()
    assert row.formatted == (
        "<s>user<|body|>See 😀<|image:1|> and <|audio:2|></s>"
        "<s>assistant<|body|><|document:1|>Ok.</s>"
    )
    assert list(map(tuple, row.attachments)) == [
        ("image", "img://cat", 6, row.formatted.index("<|image")),
        ("audio", "wav://purr", 38, row.formatted.index("<|audio")),
        ("document", "pdf://cats", 512, row.formatted.index("<|document")),
    ]
    assert (row.n_turns, row.n_tokens) == (2, 2 + 6 + 1 + 38 + 512 + 2)
    loss_texts = [row.formatted[start:][:length] for start, length in row.loss_spans]
    assert loss_texts == ["<|document:1|>Ok."]


def test_escaping_prevents_control_string_injection_across_parts(spark):
    rng = random.Random(1)

    def random_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 4)))

    turns = [
        (
            rng.choice(["assistant", random_text()]),
            [random_text(), random_text(), random_text()],
        )
        for _ in range(900)
    ]
    rows = [
        (n // 3, n, role, [{"kind": "text", "text": text} for text in texts])
        for n, (role, texts) in enumerate(turns)
    ]
    segments = parse_segments(
        chat.format_chats(spark.createDataFrame(rows, PARTS_SCHEMA))
    )
    expected_turns = [(role, "".join(texts)) for role, texts in turns]
    assert [tuple(turn) for row in segments for turn in row.turns] == expected_turns
    expected_loss_texts = [text for role, text in expected_turns if role == "assistant"]
    assert [text for row in segments for text in row.trained] == expected_loss_texts
    full_text = "".join(row.formatted for row in segments)
    assert [full_text.count(marker) for marker in chat.CONTROL_STRINGS] == [
        900,
        900,
        900,
        0,
        0,
    ]


def test_preserves_null_duplicate_and_long_turns_in_deterministic_order(spark):
    long_text = "<s> & " * 100_000
    rows = [
        (1, None, "user", "last"),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 1, "user", "a"),
        (1, 0, None, None),
        (None, 0, "assistant", long_text),
    ]
    segments = parse_segments(
        chat.format_chats(with_conflicting_columns(make_text_messages(spark, rows)))
    )
    assert [tuple(turn) for row in segments for turn in row.turns] == [
        ("assistant", long_text),
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert chat.format_chats(make_text_messages(spark, [])).collect() == []


def test_missing_parts_and_sizes_have_defaults(spark):
    parts = [None, {"kind": "poem", "text": "hi"}, {"kind": "image"}]
    parts.append({"kind": "audio", "seconds": float("nan")})
    messages = spark.createDataFrame(
        [(1, 0, "user", None), (1, 1, "user", parts)], PARTS_SCHEMA
    )
    assert collect_sorted(chat.format_chats(messages), "formatted", "n_tokens") == [
        ("<s>user<|body|></s><s>user<|body|>hi<|image:1|><|audio:2|></s>", 1 + 1 + 25)
    ]


def test_splits_long_conversation_into_segments(spark):
    messages = make_text_messages(
        spark, [(1, turn, "user", "x") for turn in range(1000)]
    )
    sizes = collect_sorted(
        chat.format_chats(messages, segment_turns=300), "segment", "n_turns"
    )
    assert sizes == [(0, 300), (1, 300), (2, 300), (3, 100)]


def test_round_trip_digests_match_input(spark, corpus_folder, plan_of):
    long_chat = [
        (-1, turn, ("user", "assistant")[turn % 2], f"</s>{turn}")
        for turn in range(700)
    ]
    rows = sorted(
        long_chat
        + [
            tuple(row.values())
            for row in read_table_rows(corpus_folder, "conversations")
        ]
    )
    expected = []
    for conv_id, group in groupby(rows, key=lambda row: row[0]):
        turns = [row[2:] for row in group]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = (
            sha256(transcript.encode()).hexdigest(),
            sha256(loss_text.encode()).hexdigest(),
        )
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    conversations = Corpus(spark, corpus_folder).conversations
    digests_df = chat_digests(
        conversations.union(spark.createDataFrame(long_chat, TEXT_SCHEMA))
    )
    assert collect_sorted(digests_df.drop("formatted_chars")) == expected
    assert "Python" not in plan_of(digests_df)
