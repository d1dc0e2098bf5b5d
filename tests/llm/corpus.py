"""Small synthetic corpora for tests."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "doc",
    "row",
    "seq",
    "Rank",
    "size",
    "node",
    "_key",
    "_slice",
    "a.b",
    "score",
)
CONFLICTING_COLUMN_NAMES += (
    "language",
    "lines",
    "mix",
    "known",
    "text_key",
    "term",
    "order",
    "kept",
)
CONFLICTING_COLUMN_NAMES += (
    "part",
    "number",
    "digest",
    "piece",
    "length",
    "offset",
    "shard",
)
CONFLICTING_COLUMN_NAMES += ("passages", "quality", "fingerprint", "runs", "bytes")

SYLLABLES = {
    "aa": "ka lo mi tu ran pel sho vin".split(),
    "bb": "szcz brz ów ęk dzi prz ył gą".split(),
    "cc": "ка ло ми ту ран пел шо вин".split(),
}


def generate_words(rng, count, lang="aa"):
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_text(rng, num_lines, lang="aa"):
    sentences = (
        " ".join(generate_words(rng, rng.randint(2, 18), lang))
        for _ in range(num_lines)
    )
    return "\n".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_row(doc_id, text, lang="aa", source="web"):
    return (doc_id, text, lang, source, None if text is None else len(text))


def make_oversized_row():
    """Return a row with 2.4 MB of text, which exceeds what a task processes in one batch."""
    return make_row(150, generate_text(random.Random(9), 34_000))


def make_edge_case_rows():
    """Return regular documents and copies, plus nulls, blanks, long texts, duplicate IDs and rows."""
    rng = random.Random(1)
    rows = []
    for doc_id in range(60):
        lang = sorted(SYLLABLES)[doc_id % 3]
        source = ("web", "web", "Books", "é", None)[doc_id % 5]
        rows.append(
            make_row(doc_id, generate_text(rng, rng.randint(1, 12), lang), lang, source)
        )
    passage = generate_text(rng, 9)
    original = generate_text(rng, 14)
    return [
        *rows,
        *(
            make_row(
                100 + n, f"{generate_text(rng, 8)}\n{passage}\n{generate_text(rng, 5)}"
            )
            for n in range(4)
        ),
        make_row(110, original),
        make_row(111, original),
        make_row(112, original.upper()),
        make_row(113, original.replace("\n", " ") + " tail"),
        make_row(114, original.replace(" ", " x", 1)),
        make_row(120, None),
        make_row(121, ""),
        make_row(122, " \t\n\x0b\x0c\r "),
        make_row(123, "12345 !?", source="digits"),
        make_row(124, "a"),
        make_row(
            125, "no break \x1c sep \x00 nul 😀 İß it's\r\nWE'LL  go\n\n", lang=None
        ),
        make_row(126, None, None, "silent"),
        make_row(130, generate_text(rng, 3000)),
        make_row(131, "a" * 20_000),
        make_row(132, "ab " * 400),
        *[make_row(140, generate_text(rng, 6))] * 3,
        make_row(141, generate_text(rng, 6)),
        make_row(141, generate_text(rng, 6)),
        make_row(None, generate_text(rng, 6)),
        make_row(None, original),
        make_row(None, None, None, None),
        make_row(-(2**63), generate_text(rng, 2)),
        make_row(2**63 - 1, generate_text(rng, 2)),
    ]
