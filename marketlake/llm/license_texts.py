"""Training data for the licence classifier: each family's names and standard wording, and synthetic paragraphs."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

UNKNOWN = "unknown"


@dataclass(frozen=True)
class LicenseFamily:
    """The names used for a licence family in notices, and excerpts from its published text."""

    names: tuple[str, ...]
    wording: tuple[str, ...] = ()


def _gnu_family(variant: str, abbreviation: str, *versions: str) -> LicenseFamily:
    title = f"GNU {variant} General Public License".replace("  ", " ")
    grant = f"You can redistribute it and/or modify it under the terms of the {title}"
    tags = [
        tag
        for version in versions
        for tag in (f"{abbreviation}-{version}", f"{abbreviation}v{version[0]}")
    ]
    return LicenseFamily(
        (title, f"GNU {abbreviation}", *tags),
        (f"{grant} as published by the Free Software Foundation.",),
    )


def _creative_commons_family(*variants: tuple[str, str]) -> LicenseFamily:
    pairs = (
        (f"Creative Commons Attribution{suffix}", f"CC BY{short_suffix}")
        for suffix, short_suffix in variants
    )
    return LicenseFamily(tuple(name for pair in pairs for name in pair))


FAMILIES = {
    "AGPL": _gnu_family("Affero", "AGPL", "3.0"),
    "Apache": LicenseFamily(
        ("Apache License", "Apache-2.0", "Apache Software License"),
        (
            "You may obtain a copy of the License at www.apache.org/licenses/LICENSE-2.0.",
            "Unless required by applicable law or agreed to in writing, software distributed under the License is"
            ' distributed on an "AS IS" BASIS.',
        ),
    ),
    "BSD": LicenseFamily(
        ("BSD License", "BSD-3-Clause", "BSD-2-Clause", "BSD-style license"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
            " that the following conditions are met.",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the"
            " following disclaimer.",
        ),
    ),
    "CC-BY": _creative_commons_family(("", "")),
    "CC-BY-NC": _creative_commons_family(
        ("-NonCommercial", "-NC"),
        ("-NonCommercial-ShareAlike", "-NC-SA"),
        ("-NonCommercial-NoDerivatives", "-NC-ND"),
    ),
    "CC-BY-ND": _creative_commons_family(("-NoDerivatives", "-ND")),
    "CC-BY-SA": _creative_commons_family(("-ShareAlike", "-SA")),
    "EPL": LicenseFamily(("Eclipse Public License", "EPL-1.0", "EPL-2.0")),
    "GPL": _gnu_family("", "GPL", "2.0", "3.0"),
    "ISC": LicenseFamily(
        ("ISC License", "License: ISC"),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
            " hereby granted.",
        ),
    ),
    "LGPL": _gnu_family("Lesser", "LGPL", "2.1", "3.0"),
    "MIT": LicenseFamily(
        ("MIT License", "MIT licence", "License: MIT", "SPDX-License-Identifier: MIT"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
            " associated documentation files.",
            "The above copyright notice and this permission notice shall be included in all copies or substantial"
            " portions of the Software.",
        ),
    ),
    "MPL": LicenseFamily(
        ("Mozilla Public License", "MPL-1.1", "MPL-2.0"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License.",
        ),
    ),
    "proprietary": LicenseFamily(
        (),
        (
            "All rights reserved.",
            "Alle Rechte vorbehalten.",
            "Tous droits réservés.",
            "Todos los derechos reservados.",
            "Proprietary and confidential.",
            "No part of this publication may be reproduced without prior written permission.",
        ),
    ),
    "public-domain": LicenseFamily(
        ("CC0", "Unlicense", "Public Domain Dedication"),
        (
            "This is free and unencumbered software released into the public domain.",
            "Dedicated to the public domain.",
        ),
    ),
}

_NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "Distributed under the terms of the {}.",
    "Text is available under the {}.",
    "License: {}",
    "{}",
    "SPDX-License-Identifier: {}",
    "Use of this source code is governed by a {}.",
    "This project uses the {}.",
    "Lizenziert unter der {}.",
    "Publié sous licence {}.",
    "Publicado bajo la licencia {}.",
)
_VERSIONS = (
    "",
    "",
    "",
    ", version 2",
    ", Version 2.0",
    " version 3",
    " v1.1",
    " 3.0",
    " 4.0",
    " 4.0 International",
)
_OTHER_TITLES = (
    "{} License",
    "{} Public License",
    "{} Software License",
    "{} Community License Agreement",
)

# Ordinary sentences that share vocabulary with licence notices.
_HARD_NEGATIVES = (
    "She renewed her driver's license.",
    "The bar lost its liquor license under the new law.",
    "He studied at MIT.",
    "An Apache helicopter landed.",
    "The Apache web server, version 2.0, was restarted.",
    "Er kam mit dem Zug.",
    "The park is open to the general public.",
    "A gnu is a lesser known antelope.",
    "The eclipse was seen by all.",
    "Mozilla released a new version of the software.",
    "All seats are reserved.",
    "They fought for equal rights.",
    "The House of Commons praised the creative work.",
    "The album was released under a different name.",
    "Entry is free of charge to any person.",
    "Permission was granted to use the source.",
    "Send it cc by mail.",
    "She is a licensed nurse.",
    "The public bought the domain.",
    "The terms and conditions of the loan were met.",
    "The text is available in the project's documentation files.",
    "BSD runs on this machine.",
    "Copy the code.",
    "Alle haben Rechte.",
    "Tous les droits de la défense.",
    "Todos los derechos humanos.",
    "It rose from 3.0 to 4.0.",
)
_NOTICE_WORDS = re.findall(
    "[A-Za-z]{4,}",
    " ".join([*_NOTICE_TEMPLATES, *_VERSIONS, *_OTHER_TITLES, *_HARD_NEGATIVES]),
)

# English, German, French and Spanish words that are too common to indicate a licence on their own.
STOP_WORDS = frozenset(
    "a all an and any are as at be by can for from in into is it its may no not of on or shall that the this to under"
    " was with without you alle das dem der die mit und unter de des du en et la le les sa sous tous el los todos y"
    " bajo nd v 0 1 2 3 4".split()
)


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))


def _generate_prose(rng: random.Random) -> str:
    """Generate a hard negative or random text mixed with notice words, so that no such word is predictive alone."""
    if rng.random() < 0.3:
        return rng.choice(_HARD_NEGATIVES)
    words = [_random_word(rng) for _ in range(rng.randint(2, 9))] + rng.sample(
        sorted(STOP_WORDS), rng.randint(1, 9)
    )
    words += rng.sample(_NOTICE_WORDS, rng.randint(0, 3)) + ["license"] * (
        rng.random() < 0.2
    )
    return " ".join(rng.sample(words, len(words))) + "."


def _generate_notice(label: str, rng: random.Random) -> str:
    if label == UNKNOWN:
        title = rng.choice(_OTHER_TITLES).format(_random_word(rng))
        return rng.choice(
            [notice for notice in _NOTICE_TEMPLATES if notice != "{}"]
        ).format(title + rng.choice(_VERSIONS))
    family = FAMILIES[label]
    phrase = rng.choice(family.names + family.wording)
    if phrase in family.names:
        return rng.choice(_NOTICE_TEMPLATES).format(phrase + rng.choice(_VERSIONS))
    words = phrase.split()
    return " ".join(
        word
        for word in words
        if len(words) < 10 or word.istitle() or rng.random() > 0.1
    )


def generate_examples(count: int, seed: int = 0) -> Iterator[tuple[str, str | None]]:
    """Yield synthetic paragraphs labelled with a family, `UNKNOWN` for a made-up licence, or None for plain prose."""
    rng = random.Random(seed)
    for _ in range(count):
        label = rng.choice([*FAMILIES, *[UNKNOWN] * 3, *[None] * 10])
        sentences = [
            _generate_prose(rng)
            for _ in range(rng.choice([0, 0, 1, 2]) + (label is None))
        ]
        if label:
            sentences.insert(
                rng.randint(0, len(sentences)), _generate_notice(label, rng)
            )
        yield " ".join(sentences), label
