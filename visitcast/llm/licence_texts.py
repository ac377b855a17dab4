"""Built-in licence families, and synthetic training paragraphs generated from their public licence text."""

import random
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from visitcast.llm.documents import constant_table

UNKNOWN = "unknown"


class LicenceFamily(NamedTuple):
    """A licence family's common names and standard notice sentences."""

    names: tuple[str, ...]
    notices: tuple[str, ...] = ()


def _gnu_notice(subject: str, licence: str) -> str:
    return (
        f"This {subject} is free software: you can redistribute it and/or modify it under the terms of the {licence} "
        "as published by the Free Software Foundation"
    )


def _creative_commons(code: str, full_name: str) -> LicenceFamily:
    return LicenceFamily(
        (
            f"CC {code} 4.0",
            f"CC {code} 3.0",
            f"CC {code} license",
            f"Creative Commons {full_name}",
        )
    )


FAMILIES = {
    "MIT": LicenceFamily(
        ("MIT License", "MIT licensed", "SPDX-License-Identifier: MIT"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction',
            "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software",
        ),
    ),
    "Apache": LicenceFamily(
        (
            "Apache License",
            "Apache License, Version 2.0",
            "Apache-2.0",
            "Apache Software License",
        ),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
            "compliance with the License",
        ),
    ),
    "BSD": LicenceFamily(
        ("BSD License", "BSD-3-Clause", "BSD-2-Clause", "BSD-style license"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met",
        ),
    ),
    "ISC": LicenceFamily(
        ("ISC License", "SPDX-License-Identifier: ISC"),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted",
        ),
    ),
    "MPL": LicenceFamily(
        ("Mozilla Public License", "MPL-2.0"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ),
    ),
    "GPL": LicenceFamily(
        (
            "GNU General Public License",
            "GNU GPL",
            "GPL-2.0",
            "GPL-3.0",
            "GPLv2",
            "GPLv3",
        ),
        (_gnu_notice("program", "GNU General Public License"),),
    ),
    "LGPL": LicenceFamily(
        (
            "GNU Lesser General Public License",
            "GNU Library General Public License",
            "GNU LGPL",
            "LGPL-2.1",
            "LGPL-3.0",
        ),
        (_gnu_notice("library", "GNU Lesser General Public License"),),
    ),
    "AGPL": LicenceFamily(
        ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"),
        (_gnu_notice("program", "GNU Affero General Public License"),),
    ),
    "CC-BY": _creative_commons("BY", "Attribution"),
    "CC-BY-SA": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC": LicenceFamily(
        (
            *_creative_commons("BY-NC", "Attribution-NonCommercial").names,
            *_creative_commons(
                "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
            ).names,
            *_creative_commons(
                "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
            ).names,
        )
    ),
    "public-domain": LicenceFamily(
        ("CC0", "CC0 1.0 Universal", "Unlicense", "Public Domain Dedication"),
        (
            "This is free and unencumbered software released into the public domain",
            "dedicated to the public domain",
        ),
    ),
    "proprietary": LicenceFamily(
        (),
        (
            "All rights reserved",
            "Proprietary and confidential",
            "Unauthorized copying of this file, via any medium, is strictly prohibited",
            "No part of this publication may be reproduced without the prior written permission of the publisher",
        ),
    ),
}

TEMPLATES = {
    name: (*family.names, *family.notices) for name, family in FAMILIES.items()
}

_GRANT_TEMPLATES = (
    "{}",
    "License: {}",
    "Licensed under the {}",
    "Released under {}",
    "Distributed under the terms of the {}",
    "This work is licensed under a {}",
    "This project is made available under the {}",
    "Use of this source code is governed by the {}",
)
_FILLER_PHRASES = (
    "See the LICENSE file for details",
    "version 2",
    "version 3 or any later version",
    "Copyright (c) The Authors",
)

# Examples for the unknown class: unsupported licences, and text that uses licence terms in unrelated contexts.
_OTHER_LICENCES = (
    "Eclipse Public License",
    "Artistic License 2.0",
    "Open Font License",
    "Open Government Licence",
    "Business Source License 1.1",
    "GNU Free Documentation License",
    "same license as before",
)
_HARD_NEGATIVES = (
    "She studied at MIT and lost her driving license",
    "Wir fahren mit dem Zug",
    "The Apache web server was released in 1995",
    "A gnu is an antelope, as the general public knows",
    "All seats are reserved, and all guests have equal rights",
    "The House of Commons praised the creative attribution of the painting",
    "Permission to park is granted free of charge",
    "The software is distributed in source and binary forms",
    "Send a copy by mail and cc the publisher",
    "The bar is licensed to sell wine under the terms of its lease",
    "Version 2.0 of the library is available",
    "The domain is public",
)


def generate_training_paragraphs(
    spark: SparkSession, per_family: int = 160, seed: int = 0
) -> DataFrame:
    """Generate synthetic ``text`` and ``family`` rows: licence grants, full or partial notices, and unknown examples."""
    rng = random.Random(seed)
    words = [
        word
        for templates in TEMPLATES.values()
        for template in templates
        for word in template.split()
    ]

    def add_noise(sentence: str, *extra_fillers: str) -> str:
        parts = [
            sentence,
            *(
                filler
                for filler in (*_FILLER_PHRASES, *extra_fillers)
                if rng.random() < 0.12
            ),
        ]
        parts += [rng.choice(_HARD_NEGATIVES)] * (rng.random() < 0.1)
        return ". ".join(rng.sample(parts, len(parts)))

    def augment_notice(notice_words: list[str]) -> str:
        """Randomly truncate a long notice and drop words, keeping the capitalized names that distinguish families."""
        if len(notice_words) < 8:
            return " ".join(notice_words)
        end = rng.choice(
            [len(notice_words), rng.randint(len(notice_words) // 2, len(notice_words))]
        )
        keep_mask = [
            idx < end and rng.random() > 0.08 for idx in range(len(notice_words))
        ]
        return " ".join(
            word
            for word, keep in zip(notice_words, keep_mask)
            if keep or word[0].isupper()
        )

    def generate_positive(family: LicenceFamily) -> str:
        if family.names and (not family.notices or rng.random() < 0.6):
            sentence = rng.choice(_GRANT_TEMPLATES).format(rng.choice(family.names))
        else:
            sentence = augment_notice(rng.choice(family.notices).split())
        # Open licence notices often include "All rights reserved" too.
        return add_noise(sentence, "All rights reserved")

    def generate_negative() -> str:
        random_words = " and ".join(rng.sample(words, rng.randint(0, 4)))
        other_grant = rng.choice(_GRANT_TEMPLATES).format(rng.choice(_OTHER_LICENCES))
        return add_noise(
            rng.choice([random_words, other_grant, rng.choice(_HARD_NEGATIVES)])
        )

    rows = [
        {"text": generate_positive(family), "family": name}
        for name, family in FAMILIES.items()
        for _ in range(per_family)
    ]
    rows += [
        {"text": generate_negative(), "family": UNKNOWN} for _ in range(6 * per_family)
    ]
    return constant_table(spark, rows, "text string, family string")
