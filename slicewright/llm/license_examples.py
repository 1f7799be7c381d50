"""Labelled training paragraphs for the license classifier. The sentences around real license text are synthetic."""

import random
from collections.abc import Iterator
from itertools import cycle, islice, product
from typing import NamedTuple

from slicewright.llm.license_texts import (
    COMMON_CLAUSES,
    CROSS_REFERENCES,
    FAMILIES,
    OTHER_LICENCES,
    PROPRIETARY,
)


class Example(NamedTuple):
    """A paragraph, the license families it mentions, and whether it ``states`` a work's terms (known family or not).

    Examples in the same ``group`` are held out together. Ungrouped examples are always used for training.
    """

    text: str
    families: tuple[str, ...]
    states: bool
    group: str | None = None


# Sentences that grant a license.
_GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "Distributed under {}.",
    "Published as {}.",
    "License: {}",
    "Licence: {}",
    "Images: {}",
    "SPDX-License-Identifier: {}",
    "This work is licensed under the {}.",
    "This work is licensed under a {}.",
    "This software is released under {}.",
    "The package is {} licensed.",
    "This project is distributed under the terms of the {}.",
    "Text is available under a {}; additional terms may apply.",
    "Use of this source code is governed by the {}.",
    "All files in this folder are covered by the {} unless noted otherwise.",
    "You may copy and share the data under the conditions of the {}.",
    "We make our code and models available under the {}.",
    "This open access article is provided under the {}, which permits reuse in any medium.",
    "This library is free software; you can redistribute it and/or modify it under the {}.",
)
# Sentences that negate a license grant or only mention a license.
_MENTION_TEMPLATES = (
    "This work is not licensed under the {}.",
    "The software is not released under {}.",
    "These files are not covered by the {}.",
    "The data isn't available under the {}.",
    "The images aren't distributed under {}.",
    "This project is no longer distributed under the {}.",
    "The code was never released under the {}.",
    "Not licensed under {}.",
    "It does not fall under the {}.",
    "We cannot publish it under the {}.",
    "Unlike the {}, ours forbids resale.",
    "Our terms are compatible with the {}.",
    "What does the {} say about patents?",
    "Should I choose the {} for my project?",
    "The {} is one of the most popular licenses.",
    "The {} was written many years ago.",
    "She gave a talk about the history of the {}.",
    "Many companies avoid {} in their products.",
    "Critics of the {} argue that it is too vague.",
    "I read the {} last night.",
    "This article compares the {} with other choices.",
    "Some people prefer the {} because it is simple.",
    "A court has discussed whether {} can be enforced.",
)
# Hard negatives: prose that uses license vocabulary without granting or reserving any rights.
_PROSE = (
    "She renewed her driving license at the public office.",
    "He studied at MIT and later worked for a software foundation.",
    "The Apache server writes its log file to this folder.",
    "All seats were reserved, and the rights of passengers were explained.",
    "The general public may use the library free of charge.",
    "Please cc me by Friday, and attach a copy of the form.",
    "The GNU compiler was released in a new version.",
    "Register a domain before the site is made public.",
    "The House of Commons praised the creative work of the authors.",
    "Mozilla and Eclipse both run on BSD.",
    "The film takes artistic license with the facts.",
    "The restaurant is licensed under the laws of the state.",
    "The prisoners were released under the terms of the treaty.",
    "Wir fahren mit dem Zug.",
)
# Phrases that can directly precede a license name, mapped to whether they indicate a grant.
_CONNECTING_PHRASES = {
    **dict.fromkeys(
        ["under the", "under", "licensed under", "released under the"], True
    ),
    **dict.fromkeys(["the", "", "of the", "not under the"], False),
}
# Common words that carry no signal for either label.
_NEUTRAL_WORDS = """also an anyone are authors but can data everyone files for free from has have is it its more now of on our
    people please project so some their them these they this to use was we were which will with you your""".split()
_DUAL_LICENSE_TEMPLATES = (
    "{} OR {}",
    "({} OR {})",
    "{} AND {}",
    "SPDX-License-Identifier: {} OR {}",
    "Dual licensed under {} or {}.",
)
_VERSIONS = (
    "",
    "",
    "",
    " 4.0",
    " 3.0",
    " 2.5",
    ", version 3",
    ", Version 2.0",
    " 4.0 International",
    " or later",
)
_ATTRIBUTION_VERSIONS = ("2.0", "2.5", "3.0", "4.0")
_DATES = (
    "",
    "",
    " Version 2, June 1991",
    " Version 1.3, 3 November 2008",
    " Version 2.0, January 2004",
)
_PREFIXES = (
    "",
    "",
    "",
    "",
    "Copyright (c) 2020 The Authors. ",
    "Copyright 2011 Example Ltd. ",
)
_SUFFIXES = (
    "",
    "",
    "",
    "",
    " See the LICENSE file for details.",
    " Contact us for more information.",
)
# Placeholder token for out-of-vocabulary words.
FILLER = "xx"
_NAMES_PER_SENTENCE = 2


def build_training_examples() -> list[Example]:
    """Build grants, titles and real passages for each family, plus negations, mentions, other licenses and prose."""
    rng = random.Random(0)
    examples = [
        *_generate_sentences(rng),
        *_generate_short_forms(rng),
        *_generate_passages(rng),
    ]
    vocabulary = sorted(
        {
            word
            for example in examples
            for word in example.text.lower().split()
            if word.isalpha()
        }
    )
    random_texts = (
        f" {FILLER} ".join(rng.sample(vocabulary, rng.randint(2, 8)))
        for _ in range(200)
    )
    # Add negatives for "mit", which is a common German word.
    german_texts = (
        f"{_random_filler(rng, 0, n)} mit {_random_filler(rng, 0, n)}"
        for n in range(1, 12)
        for _ in range(12)
    )
    return examples + [
        Example(text, (), False) for text in (*vocabulary, *random_texts, *german_texts)
    ]


def _random_filler(rng: random.Random, min_words: int, max_words: int) -> str:
    return " ".join([FILLER] * rng.randint(min_words, max_words))


def _generate_sentences(rng: random.Random) -> Iterator[Example]:
    def render_sentence(template: str, name: str) -> str:
        return (
            rng.choice(_PREFIXES)
            + template.format(name + rng.choice(_VERSIONS))
            + rng.choice(_SUFFIXES)
        )

    for family, (names, tags, _) in FAMILIES.items():
        name_cycle = cycle(names + tags)
        for template, name in zip(
            (_GRANT_TEMPLATES + _MENTION_TEMPLATES) * _NAMES_PER_SENTENCE, name_cycle
        ):
            yield Example(
                render_sentence(template, name),
                (family,),
                template in _GRANT_TEMPLATES,
                template,
            )
        for template, name in zip(rng.sample(_GRANT_TEMPLATES, 4), name_cycle):
            yield Example(
                f"All rights reserved. {render_sentence(template, name)}",
                (family, PROPRIETARY),
                True,
                template,
            )
        # With random context, only the words next to the name distinguish a grant from a mention.
        for (phrase, is_grant), name in zip(
            [*_CONNECTING_PHRASES.items()] * 5, name_cycle
        ):
            before, after = (
                " ".join(
                    rng.choices(_NEUTRAL_WORDS + [FILLER] * 20, k=rng.randint(n, 9))
                )
                for n in (3, 0)
            )
            yield Example(f"{before} {phrase} {name} {after}", (family,), is_grant)
    for name in OTHER_LICENCES:
        yield from (
            Example(render_sentence(template, name), (), True, name)
            for template in ["{}", *rng.sample(_GRANT_TEMPLATES, 10)]
        )
    yield from (Example(text, (), False, text) for text in _PROSE * 5)


def _generate_short_forms(rng: random.Random) -> Iterator[Example]:
    """Yield license titles, attributions ending in a Creative Commons code, and dual-license expressions."""
    for family, texts in FAMILIES.items():
        for name, date in product(texts.names, _DATES):
            yield Example(rng.choice(["", "The "]) + name + date, (family,), True)
        for name, version in product(
            [name for name in texts.names if name.startswith("CC ")],
            _ATTRIBUTION_VERSIONS * 4,
        ):
            yield Example(
                f"{_random_filler(rng, 1, 9)} {name} {version}", (family,), True
            )
    tag_family_pairs = [
        (tag, family)
        for family, texts in FAMILIES.items()
        for tag in islice(cycle(texts.tags), 5)
    ]
    for pair, template in product(tag_family_pairs, _DUAL_LICENSE_TEMPLATES):
        tags, families = zip(*rng.sample([pair, rng.choice(tag_family_pairs)], 2))
        yield Example(template.format(*tags), families, True)


def _generate_passages(rng: random.Random) -> Iterator[Example]:
    """Yield license passages, randomly trimmed and concatenated with common clauses to mimic real documents."""
    passages = [
        Example(text, (family,), True)
        for family, texts in FAMILIES.items()
        for text in texts.passages
    ]
    passages += [
        Example(text, (family,), False) for text, family in CROSS_REFERENCES.items()
    ]
    for example in [
        *passages,
        *(Example(text, (), False) for text in COMMON_CLAUSES),
    ] * 10:
        words = example.text.split()
        trimmed = " ".join(
            words[
                rng.randint(0, len(words) // 6) : len(words)
                - rng.randint(0, len(words) // 6)
            ]
        )
        clauses = rng.sample(COMMON_CLAUSES, rng.choice([0, 0, 1, 2]))
        yield example._replace(
            text=" ".join([rng.choice(_PREFIXES) + trimmed, *clauses])
        )
