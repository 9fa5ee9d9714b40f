"""Test fuzzy matching against edit distance, and scoring on held-out data. Insults are synthetic."""

from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deskfunnel.llm import corpus, lexicon, queries
from deskfunnel.llm.arrays import MISSING
from deskfunnel.llm.lexicon import Lexicon, max_edit_distance
from deskfunnel.llm.toxicity import THRESHOLD, ToxicityModel, drop_toxic, score_toxicity
from deskfunnel.llm.toxicity_training import train_toxicity_model
from tests.llm.texts import (
    collect_sorted_by_id,
    make_documents,
    check_edge_case_rows,
    generate_text,
    with_passthrough_columns,
)

MODEL = ToxicityModel.of_words(
    ["Idiot", "disgusting", "moron", "scum"], innocent=["idiom"]
)
WORDS = st.lists(st.text("aéb", min_size=1, max_size=11), max_size=12)


@cache
def edit_distance(one: str, other: str) -> int:
    """Count the minimum insertions, deletions, substitutions and adjacent transpositions."""
    if not one or not other:
        return len(one + other)
    costs = [
        edit_distance(one[1:], other) + 1,
        edit_distance(one, other[1:]) + 1,
        edit_distance(one[1:], other[1:]) + (one[0] != other[0]),
    ]
    if one[:2] == other[1::-1]:
        costs.append(edit_distance(one[2:], other[2:]) + 1)
    return min(costs)


def score(text: str) -> float:
    return MODEL.assess(pa.array(['he said "', text, 'you"'])).field("score")[1].as_py()


@settings(deadline=None, derandomize=True, max_examples=200)
@given(WORDS, WORDS)
def test_nearest_term_matches_brute_force(terms, words):
    words += [
        variant
        for term in terms
        for variant in (term, term[1:], f"b{term}a", f"{term[:-2]}é")
    ]
    words += [word[:2] + word[2:4][::-1] + word[4:] for word in words]

    def find_nearest(word):
        distances = [
            (edit_distance(word, term), index) for index, term in enumerate(terms)
        ]
        candidates = [
            pair for pair in distances if pair[0] <= max_edit_distance(terms[pair[1]])
        ]
        return min(candidates, default=(MISSING, MISSING))

    term_indices, edits = Lexicon(terms).nearest(words)
    assert list(zip(edits, term_indices)) == list(map(find_nearest, words))


def test_state_cache_eviction_does_not_affect_matches(monkeypatch):
    monkeypatch.setattr(lexicon, "MAX_TRANSITIONS", 3)
    _, edits = Lexicon(["idiot"]).nearest(["idiot", "idi0t", "ideal", "idiots"])
    assert edits.tolist() == [0, 1, MISSING, 1]


@pytest.mark.parametrize(
    "text",
    [
        "What an IDIOT.",
        "what an idi0t",
        "what an idoit",
        "what an id!ot!",
        "such s**m",
        "d!sgu$t*ng",
        "moron!go away",
        "that is disgustnig",
        "you're a moroon, aren't you",
        'She said "fine". Idiot. "Bye."',
    ],
)
def test_flags_abuse_across_spelling_variants(text):
    assert score(text) >= THRESHOLD


@pytest.mark.parametrize(
    "text",
    [
        'The sign read "you are an idiot" in red.',
        "Il a crié « idiot » hier.",
        "The novel 'Idiot' is long.",
        "The critic called the plot disgusting.",
        "an old idiom",
        "a large sum",
        'The sign read "s**m" in red.',
        "s***m or s*m or id*ot*ic",
        "mo* *n is *very* **bold**",
    ],
)
def test_does_not_flag_quotations_or_benign_words(text):
    assert score(text) < THRESHOLD


def test_targeted_insults_score_higher():
    assert (
        score("you idiot")
        > score("an idiot")
        > score('an "idiot"')
        > score("fine")
        == score("")
    )


def test_masked_term_is_one_verbatim_hit_and_does_not_span_documents():
    hits = (
        MODEL.assess(pa.array(["so m*r*n, scum", "id*", "*t", ""]))
        .field("hits")
        .to_pylist()
    )
    actual = [
        [(hit["word"], hit["term"], hit["place"]) for hit in doc_hits]
        for doc_hits in hits
    ]
    assert actual == [[("m*r*n", "moron", 1), ("scum", "scum", 4)], [], [], []]


def test_handles_edge_case_rows_and_term_at_end_of_long_text(spark):
    long_text = "so " * 10**6 + "scum"
    actual = check_edge_case_rows(
        spark, lambda docs: score_toxicity(docs, MODEL), "hits", long_text
    )
    hit = {"word": "scum", "term": "scum", "place": 10**6, "weight": 1.0}
    assert actual == {"null": [], "empty": [], "long": [hit]}


def test_drop_toxic_preserves_non_toxic_rows(spark):
    docs = with_passthrough_columns(
        make_documents(spark, ["fine", None, "you moron"]), "score", "hits"
    )
    assert sorted(drop_toxic(docs, MODEL).collect()) == sorted(docs.collect())[:2]


def test_training_does_not_learn_spurious_terms_from_near_duplicates(spark):
    toxic = [f"{generate_text(seed, 20)} gronk flurb zonked" for seed in range(6)]
    toxic += [
        f"{generate_text(0, 20)} gronk flurb zonked copy{index}" for index in range(20)
    ]
    docs = make_documents(
        spark, [*toxic, *[generate_text(seed, 20) for seed in range(10, 60)], None]
    )
    labels = [(doc_id, int(doc_id < len(toxic))) for doc_id in range(77)] + [
        (None, 1),
        (30, None),
        (0, 0),
    ]
    model = train_toxicity_model(
        docs, spark.createDataFrame(labels, "doc_id long, toxic int")
    )

    assert {term.word for term in model.terms} == {"gronk", "flurb", "zonked"}
    unseen_docs = make_documents(spark, ["gronck and zonkd", generate_text(0, 20)])
    scores = collect_sorted_by_id(score_toxicity(unseen_docs, model), "score")
    assert scores[0] >= THRESHOLD > scores[1]


def test_model_trained_without_labels_flags_nothing(spark):
    docs = make_documents(spark, ["you idiot"])
    model = train_toxicity_model(
        docs, spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert not model.terms and drop_toxic(docs, model).count() == 1


def test_high_recall_and_low_false_positive_rate_on_held_out_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = scored_df.join(corpus.labels(spark, data_dir), "doc_id")
    positive_rates = dict(labelled_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] >= 0.9 and positive_rates[0] <= 0.01
