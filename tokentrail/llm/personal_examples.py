"""Generate labelled examples by surrounding synthetic PII and hard negatives with corpus words."""

import random
import string
from collections.abc import Iterator

from tokentrail.llm.personal_spans import CONTEXT_KEYWORDS, KINDS, Span

# Each template placeholder expands to a random character from its alphabet; ~ expands to a word.
ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "^": "0123456789ABCDEF",
    "*": string.ascii_letters + string.digits,
}

# For each `CONTEXT_KEYWORDS` category: (standalone templates, templates that require a keyword).
# The last three categories are not personal data.
FORMATS = {
    "email": (
        ["~.~@~.com", "~## [at] ~ [dot] org", "~(at)~.net", "~ @ ~.~.de", "é~@~.fr"],
        [],
    ),
    "ip": (
        [
            "1##[.]##[.]#[.]1##",
            "1##.##.#.##",
            "2%%%:%%%::%%%%:%%",
            ":".join(["%%%%"] * 8),
        ],
        ["fe80::%%%:%%%%"],
    ),
    "card": (
        ["#" * 16, "#### #### #### ####", "####-####-####-####", "####.####.####.####"],
        ["3### ###### #####", "#" * 15],
    ),
    "phone": (
        [
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "0# ## ## ## ##",
            "+## ### #######",
        ],
        ["0### #######", "###-####", "#" * 10, "0##/#######"],
    ),
    "iban": (
        ["DE## #### #### #### #### ##", "GB##^^^^" + "#" * 14, "ES" + "#" * 22],
        [],
    ),
    "national_id": (["###-##-####"], ["### ## ####", "#" * 9]),
    "secret": (
        ["~_" + "*" * 24 + "#", "#" + "*" * 39],
        ["%" * 32, "%" * 40, "^" * 40, "%" * 64],
    ),
    "catalogue": (
        [
            "978-#-###-#####-#",
            "978" + "#" * 10,
            "#" * 7,
            "#" * 9,
            "#" * 10,
            "~-~-~-20##-~",
        ],
        ["#" * 16, "#" * 15, "###-####", "###-###-####", "####-####-####-####"],
    ),
    "software": (
        [
            "%" * 32,
            "%" * 40,
            "^" * 32,
            "%%%%%%%%-%%%%-%%%%-%%%%-" + "%" * 12,
            "~@#.#.##",
        ],
        ["##.#.9##.###", "%" * 64, "~_~_~_v#_final", "~@2x.png"],
    ),
    "quantity": (
        [
            "20##-0#-1#",
            "1#.0#.19##",
            "0#/2#/20##",
            "1#:2#:3#",
            "19##-20##",
            "#.########",
        ],
        ["## ### ###", "#.###.###.9##", "1" + "#" * 12, "## ## ## ### # ## ####"],
    ),
}
SEPARATORS = [" ", ": ", " = ", "=", " no. ", " is ", ' = "']
ENDINGS = [" ", " ", ". ", ", ", "\n", "! "]


def _fill_template(template: str, words: list[str], rng: random.Random) -> str:
    choices = ALPHABETS | {"~": words}
    return "".join(rng.choice(choices.get(char, char)) for char in template)


def generate_synthetic_examples(
    texts: list[str], count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield `count` short texts and their PII spans, with alphabetic filler words from `texts`."""
    rng = random.Random(seed)
    words = [
        word
        for text in texts
        for word in text.split()
        if word.isalpha() and len(word) < 20
    ]
    ascii_words = [word.lower() for word in words if word.isascii()] or ["name"]
    weights = [1 if category in KINDS else 2 for category in FORMATS]
    for _ in range(count):
        text, spans = "", []
        for category in rng.choices(list(FORMATS), weights, k=3):
            filler_words = rng.choices(words or ascii_words, k=rng.randrange(7))
            text += "".join(f"{word} " for word in filler_words)
            templates, keyword_templates = FORMATS[category]
            if rng.random() < 0.6:
                templates = templates + keyword_templates
                text += rng.choice(CONTEXT_KEYWORDS[category]) + rng.choice(SEPARATORS)
            value = _fill_template(rng.choice(templates), ascii_words, rng)
            spans.append(Span(category, len(text), len(text) + len(value)))
            text += value + '"' * text.endswith('"') + rng.choice(ENDINGS)
        yield text, [span for span in spans if span.kind in KINDS]
