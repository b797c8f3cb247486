"""Test helpers for synthetic text, edge-case inputs and query plan inspection."""

import random

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ki ku ta to na ni ma mo ra ri sa".split(),
    "bb": "sch ung ein ber lich ach ver zu ge keit".split(),
    "cc": "eau que ment oi é elle aux ier tre ç".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t\r\n",
    "x",
    "It's  two\tspaces ,and\x00 a NUL. \n\nDon't WE'LL 12345 3.14",
    "ΟΔΟΣ İstanbul Straße ǅ e\u0301 \u0301x ﬁ ㎏ ²",
    "日本語の文章。 한국어 ภาษาไทย 👩\u200d👩\u200d👧 𝒳 \ufeffmark",
    "no\u00a0break \u2003 em\u3000wide \u0085 next\x1c sep \u2028 line",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "trailing space ",
    " é é, é. ¡ ¿ × ÷ ",
]


def generate_text(seed, n_words, language="aa"):
    """Generate random words in a synthetic language, deterministically for a given seed."""
    rng = random.Random(f"{language}{seed}")
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def values_by_doc_id(df, column):
    """Collect a column's values into a list ordered by ``doc_id``."""
    rows = df.select("doc_id", column).collect()
    return [value for _, value in sorted(rows, key=lambda row: row[0])]


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
