"""Helpers for building small synthetic test corpora."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "en": "th e an in re wh ou st ing ly".split(),
    "fr": "é eau oi ment qu è ç eux le ier".split(),
    "de": "sch ung ei ü ver keit pf ö ge tz".split(),
}


def make_words(n, seed, lang="en"):
    """Generate ``n`` synthetic words in which repeated 4-grams are very unlikely."""
    rng = random.Random(f"{seed} {lang}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5))) for _ in range(n)
    ]


def make_text(n, seed, lang="en"):
    return " ".join(make_words(n, seed, lang))


def replace_words(text, n_edits, seed):
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def split(text):
    """Split the text into words as bytes, so that only ASCII whitespace acts as a delimiter."""
    return (text or "").encode().split()


def make_corpus_df(spark, rows):
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    return spark.createDataFrame(
        [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    )


def with_extra_columns(df, *names):
    """Add string columns to test for name collisions with an operator's own columns."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in names))


def components(nodes, edges):
    """Map each node to the smallest node in its connected component, using label propagation."""
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def make_embeddings_df(spark, rows, element_type="double"):
    """Build an embeddings DataFrame from ``(vec_id, embedding)`` tuples."""
    return spark.createDataFrame(
        list(rows), f"vec_id long, embedding array<{element_type}>"
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
