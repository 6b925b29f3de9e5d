"""Tests for toxicity scoring and lexicon learning. The abusive sentences are synthetic test data."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import product
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from foreshock.llm import queries
from foreshock.llm.clause_grammar import (
    INPUT_SYMBOLS,
    compose_grammar,
    build_transducers,
)
from foreshock.llm.lexicon import BASE_RATE, Lexicon, learn_lexicon
from foreshock.llm.toxicity import THRESHOLD, ClauseScorer, drop_toxic, score_toxicity
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    frame,
    edge_case_documents,
    generate_prose,
    recorded,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def scorer() -> ClauseScorer:
    return ClauseScorer(Lexicon())


@pytest.mark.parametrize(
    ("text", "toxic"),
    [
        ("You are an idiot.", True),
        ("You are not an idiot.", False),
        ("You aren’t a stupid idiot", False),
        ("Not now, idiot!", True),
        ("It is not raining. Idiot!", True),
        ("The witness said that he was an idiot.", False),
        ('The sign read "You idiot. I will kill you."', False),
        ('"Hello there" you moron', True),
        ('A 5" nail. You are an idiot.', True),
        ('A 5" nail, you idiot, and a 6" one.', True),
        ("“Unclosed. You are an idiot.", True),
        ("Das Schild: „you idiot“, le panneau : « you idiot »", False),
        ('The sign read “no "idiot" here”', False),
        ("I told you, you are an idiot.", True),
        ("I was called an idiot.", False),
        ("He said hello, but you are an idiot.", True),
        ("He said I called you an idiot.", False),
        ("You are not only an idiot.", True),
        ("I said I will kill you.", True),
        ("I already told you, I will kill you.", True),
        ("We have repeatedly said that you are a moron", True),
        ("I heard she said I will kill you.", False),
        ("I never said that I will kill you.", False),
        ("Nobody likes you idiot", True),
        ("I don't need you loser", True),
        ("I don't think you are an idiot.", False),
        ("I would never call you stupid", False),
        ("We will beat them on Sunday", False),
        ("The sun will burn your skin.", False),
        ("I'll beat you up", True),
        ("We are going to beat him to a pulp", True),
        ("I won't beat you up", False),
        ("I will kill you", True),
        ("I'm going to find you and hurt your family", True),
        ("You deserve to die.", True),
        ("I will never hurt you.", False),
        ("I will kill the process and call you.", False),
        ("The battery will die.", False),
        ("An oxymoron is a figure of speech.", False),
    ],
)
def test_classifies_toxicity_using_clause_context(scorer, text, toxic):
    assert (scorer(text)[0] >= THRESHOLD) == toxic


def test_targeted_and_consecutive_insults_score_higher(scorer):
    assert (
        scorer("an idiot")[0]
        < scorer("you idiot")[0]
        < scorer("you moron and idiot")[0]
        < scorer("you moron idiot")[0]
    )


def test_matched_clause_offsets_are_in_code_points(scorer):
    text = "İ😀 is fine.\nYou idiot! Well; I will hurt you"
    assert [(text[start:end], kind) for start, end, kind, _ in scorer(text)[1]] == [
        ("You idiot!", "insult"),
        ("I will hurt you", "threat"),
    ]


def test_composed_grammar_matches_sequential_transducers():
    def run_transducer(transducer, inputs):
        state, outputs = 0, []
        for symbol, weight in inputs:
            state, output, factor = transducer.arcs[state][symbol]
            outputs.append((output, weight * factor))
        return outputs

    inputs = expected = [
        (symbol, 1.0) for symbol in random.Random(1).choices(INPUT_SYMBOLS, k=20_000)
    ]
    for transducer in build_transducers().values():
        expected = run_transducer(transducer, expected)
    assert run_transducer(compose_grammar(), inputs) == expected


def reference_insult_weight(prefix: str) -> float:
    """Compute an insult's expected weight using regexes instead of transducers.

    ``prefix`` encodes the preceding tokens, one character per token.
    """
    negation_scope = r"(?:(?!(?<=w)y)[^,b.o]){0,3}"
    clause = re.sub("I[ao]*s", "", re.split(r'["b.]', prefix)[-1])
    factors = [
        (1.25, prefix.endswith("i")),
        (2.0, re.search(r"y[^,b.]{0,3}$", prefix)),
        (0.05, re.search(rf"n(?:{negation_scope}t)*{negation_scope}$", prefix)),
        (0.05, prefix.count('"') % 2 or "s" in clause),
    ]
    return math.prod(factor for factor, applies in factors if applies)


def test_insult_scores_match_regex_reference_on_random_sentences(scorer):
    vocab = {
        word[0]: word
        for word in 'window idiot you not think only already I said " , but .'.split()
    }
    rng = random.Random(1)
    for _ in range(3000):
        symbols = "".join(rng.choices([*vocab, *"wwii"], k=rng.randint(1, 16)))
        symbols += '"' * (symbols.count('"') % 2)
        weight = sum(
            reference_insult_weight(symbols[:i])
            for i, symbol in enumerate(symbols)
            if symbol == "i"
        )
        assert scorer(" ".join(map(vocab.get, symbols)))[0] == pytest.approx(
            1 - (1 - BASE_RATE) * 0.5**weight
        ), symbols


def test_threat_scores_depend_on_token_gaps(scorer):
    for first_gap, second_gap in product(range(7), repeat=2):
        weights = {
            "will {} kill {} you": (second_gap <= 2)
            * (1.0 if first_gap <= 4 else 0.25),
            "will {} beat {} them": (first_gap <= 4 and second_gap <= 2) * 0.05,
            "you {} should {} die": (first_gap <= 2 and second_gap <= 4)
            * (2.0 if first_gap + second_gap <= 2 else 1.0),
        }
        for template, weight in weights.items():
            score = scorer(template.format("word " * first_gap, "word " * second_gap))[
                0
            ]
            assert score == pytest.approx(1 - (1 - BASE_RATE) * math.exp(-2.5 * weight))


def test_predicts_held_out_labels_without_leakage(default_spark, corpus_dir, tmp_path):
    result_df = queries.toxicity_scores(default_spark, corpus_dir)
    assert result_df.schema.simpleString().startswith(
        "struct<doc_id:bigint,held_out:boolean,score:double,predicted:int"
    )
    scored = {row.doc_id: row for row in result_df.collect()}
    labels = recorded(corpus_dir, "labels")
    assert all(
        row.held_out == (crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in scored.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored.values()
    )
    confusion = Counter(
        (toxic, scored[doc_id].predicted)
        for doc_id, _, toxic in labels
        if scored[doc_id].held_out
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.85
    )

    flipped_labels = [
        {"doc_id": doc_id, "toxic": toxic ^ scored[doc_id].held_out}
        for doc_id, _, toxic in labels
    ]
    pq.write_table(
        pa.Table.from_pylist(
            flipped_labels, pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
        ),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{corpus_dir}/documents.parquet")
    assert_same_rows(
        queries.toxicity_scores(default_spark, str(tmp_path)).collect(), scored.values()
    )


def test_learns_toxic_stems_without_flagging_benign_terms(as_if_large):
    suffixes = ["o", "a", "es", "ito", "uza"]
    toxic_rows = [
        (i, f"{generate_prose(i, 40)} zork{suffixes[i % 5]}" + " bystander" * (i < 8))
        for i in range(40)
    ]
    clean_rows = [(i, generate_prose(i, 40) + " pond scum") for i in range(100, 400)]
    labels = (
        [(doc_id, 1) for doc_id, _ in toxic_rows]
        + [(doc_id, 0) for doc_id, _ in clean_rows]
        + [(0, 0), (None, 1), (901, 1), (905, None), (777, 1)]
    )
    input_df = with_conflicting_columns(
        documents(as_if_large, toxic_rows + clean_rows + edge_case_documents())
    )
    trained_scorer = ClauseScorer(
        learn_lexicon(input_df, frame(as_if_large, LABELS_SCHEMA, labels))
    )
    assert [
        trained_scorer(text)[0] >= THRESHOLD
        for text in ("Zorkissimo", "bystander", "pond scum", "idiot")
    ] == [True, False, False, True]


def test_learns_all_predictive_terms_without_vocabulary_cap(small):
    # Each synthetic word is the only insult in its documents and, at two characters, is too short to have a stem.
    insults = [chr(0x4E00 + i // 80) + chr(0x4E00 + i % 80) for i in range(5100)]
    rows = [
        (i, f"{insults[i % 5100] if i < 30_600 else ''} {crc32(str(i).encode())}")
        for i in range(170_000)
    ]
    labels_df = frame(
        small, LABELS_SCHEMA, [(doc_id, int(doc_id < 30_600)) for doc_id, _ in rows]
    )
    assert set(insults) <= set(
        learn_lexicon(documents(small, rows), labels_df, max_examples=len(rows)).weights
    )


def test_handles_edge_cases_and_insult_at_end_of_long_document(small):
    input_df = with_conflicting_columns(
        documents(
            small,
            [
                *edge_case_documents(),
                (1, generate_prose(1, 60_000).replace("\n", " ") + " You moron"),
            ],
        )
    )
    scores = [
        (row.doc_id, row.score)
        for row in score_toxicity(input_df).filter("NOT doc_id <=> 1").collect()
    ]
    assert_same_rows(scores, [(row[0], BASE_RATE) for row in edge_case_documents()])
    assert_same_rows(
        drop_toxic(input_df).collect(), input_df.filter("NOT doc_id <=> 1").collect()
    )


def test_handles_empty_input_and_insufficient_training_data(small):
    assert score_toxicity(documents(small, [])).collect() == []
    assert (
        learn_lexicon(documents(small, []), frame(small, LABELS_SCHEMA, []))
        == Lexicon()
    )
    lexicon = learn_lexicon(
        documents(small, [(1, "a"), (2, None)]),
        frame(small, LABELS_SCHEMA, [(1, 1), (2, 0)]),
    )
    assert lexicon.weights == Lexicon().weights
