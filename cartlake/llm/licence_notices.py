"""Names and standard wording for each licence family, and labelled training examples generated from them."""

import random
from collections.abc import Iterator

UNKNOWN = "unknown"

# The names and short identifiers that notices use for each licence family.
LICENCE_NAMES = {
    "MIT": ["MIT License", "Expat License", "License: MIT", "Identifier: MIT"],
    "Apache": [
        "Apache License",
        "Apache License, Version 2.0",
        "Apache Software License",
        "Apache-2.0",
    ],
    "BSD": ["BSD License", "BSD-style license", "BSD-2-Clause", "BSD-3-Clause"],
    "ISC": ["ISC License", "License: ISC", "Identifier: ISC"],
    "GPL": [
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
    ],
    "LGPL": [
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "LGPL-2.1",
        "LGPL-3.0",
    ],
    "AGPL": [
        "GNU Affero General Public License",
        "GNU Affero General Public License, version 3",
        "AGPL-3.0",
    ],
    "MPL": ["Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0"],
    "EPL": ["Eclipse Public License", "EPL-1.0", "EPL-2.0"],
    "CC-BY": [
        "CC BY 3.0",
        "CC BY 4.0",
        "Creative Commons Attribution License",
        "Creative Commons Attribution 4.0",
    ],
    "CC-BY-SA": [
        "CC BY-SA",
        "CC BY-SA 3.0",
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike",
    ],
    "CC-BY-NC": [
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
    ],
    "CC-BY-ND": [
        "CC BY-ND",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives",
    ],
    "public-domain": ["CC0 1.0", "CC0 Public Domain Dedication", "The Unlicense"],
}

# Distinctive sentences from each family's licence text or standard header.
LICENCE_TEXTS = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions",
    ],
    "Apache": ["you may not use this file except in compliance with the License"],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistributions of source code must retain the above copyright notice, this list of conditions",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
    ],
    "MPL": ["If a copy of the MPL was not distributed with this file"],
    "public-domain": [
        "This is free and unencumbered software",
        "released into the public domain",
        "dedicated to the public domain",
        "This work is in the public domain",
    ],
    "proprietary": [
        "All rights reserved",
        "Proprietary and confidential",
        "Unauthorized copying is strictly prohibited",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
    ],
}

# Format strings for notices. The placeholder takes a licence name.
NOTICE_FORMATS = [
    "{}",
    "Licensed under {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "Distributed under the terms of the {}; see the accompanying file for details.",
    "Text is available under {}; additional terms may apply.",
    "Use of this source code is governed by a {} that can be found in the LICENSE file.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} as published",
    "SPDX-License-Identifier: {}",
]

# Negative examples: licences outside the families above, and non-notices that share vocabulary with notices.
OTHER_LICENCE_NAMES = [
    "Artistic License 2.0",
    "Boost Software License, Version 1.0",
    "European Union Public License",
    "Microsoft Public License",
    "Open Database License",
    "SIL Open Font License, version 1.1",
    "same license as the project",
]
HARD_NEGATIVES = [
    "You need a valid driving license to rent a car.",
    "The museum is open to the general public.",
    "She studied at MIT and flew an Apache helicopter.",
    "The gnu is an antelope, and an eclipse hides the sun.",
    "Version 2.0 was released in spring, version 3.0 in summer and version 4.0 in autumn.",
    "All seats are reserved, and all citizens have equal rights.",
    "Delivery is free of charge to any person in the city.",
    "The House of Commons praised a creative use of the public domain name system.",
    "Mozilla, BSD and GNU software is used in this work.",
    "Copyright notice and permission to copy, by the source, with or without fee.",
    "Keep this file confidential; smoking is strictly prohibited.",
]


def templates() -> list[tuple[str, str]]:
    """Return the (family, text) templates used to confirm a predicted notice."""
    return [
        (family, text)
        for table in (LICENCE_NAMES, LICENCE_TEXTS)
        for family, texts in table.items()
        for text in texts
    ]


def generate_examples() -> Iterator[tuple[str, str]]:
    """Yield (family, text) examples: every name in every notice format, and licence texts augmented by word dropout."""
    rng = random.Random(0)
    for family, names in (LICENCE_NAMES | {UNKNOWN: OTHER_LICENCE_NAMES}).items():
        for notice in (
            notice_format.format(name)
            for name in names
            for notice_format in NOTICE_FORMATS
        ):
            yield family, notice
            yield family, f"{notice} {rng.choice(HARD_NEGATIVES)}"
        # An open licence often follows "All rights reserved" and takes precedence over it.
        yield from (
            (family, f"All rights reserved. {name}")
            for name in names
            if family != UNKNOWN
        )
    for family, sentences in (LICENCE_TEXTS | {UNKNOWN: HARD_NEGATIVES}).items():
        for sentence in sentences * 6:
            words = sentence.split()
            dropped_indices = rng.sample(range(len(words)), len(words) // 5)
            yield family, " ".join(
                word for idx, word in enumerate(words) if idx not in dropped_indices
            )
            yield family, f"{rng.choice(HARD_NEGATIVES)} {sentence}"
            yield family, sentence
