"""Licence statement templates, used to train the classifier and verify its predictions."""

# Common names and SPDX identifiers for each licence family.
LICENCE_NAMES = {
    "agpl": ["GNU Affero General Public License", "GNU AGPL", "AGPL", "AGPLv3"],
    "apache": ["Apache License", "Apache Software License", "Apache-2.0"],
    "bsd": [
        "BSD License",
        "BSD-style license",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "New BSD",
        "Simplified BSD",
    ],
    "cc-by": ["Creative Commons Attribution", "CC BY"],
    "cc-by-nc": ["Creative Commons Attribution-NonCommercial", "CC BY-NC"],
    "cc-by-nc-nd": [
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        "CC BY-NC-ND",
    ],
    "cc-by-nc-sa": [
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        "CC BY-NC-SA",
    ],
    "cc-by-nd": [
        "Creative Commons Attribution-NoDerivatives",
        "Creative Commons Attribution-NoDerivs",
        "CC BY-ND",
    ],
    "cc-by-sa": [
        "Creative Commons Attribution-ShareAlike",
        "Creative Commons Attribution-Share Alike",
        "CC BY-SA",
    ],
    "epl": ["Eclipse Public License", "EPL-2.0", "EPL-1.0"],
    "gfdl": ["GNU Free Documentation License", "GFDL"],
    "gpl": ["GNU General Public License", "GNU GPL", "GPL", "GPLv2", "GPLv3"],
    "isc": ["ISC License", "ISC"],
    "lgpl": [
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
        "LGPL",
        "LGPLv3",
    ],
    "mit": ["MIT License", "MIT", "Expat License"],
    "mpl": ["Mozilla Public License", "MPL-2.0", "MPL-1.1"],
    "public-domain": [
        "CC0",
        "Creative Commons Zero",
        "Creative Commons CC0",
        "Unlicense",
    ],
}

# Licence grant phrases that precede a licence name.
GRANT_PHRASES = [
    "licensed under",
    "released under",
    "distributed under",
    "published under",
    "available under",
    "provided under",
    "under the terms of",
    "subject to the terms of",
    "governed by",
    "License:",
    "SPDX-License-Identifier:",
]

# Clauses that state terms without naming a licence, mostly the opening lines of licence texts.
CLAUSES = {
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met"
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted"
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files"
    ],
    "proprietary": [
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
        "Proprietary and confidential",
        "No part of this publication may be reproduced",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain",
        "dedicated to the public domain",
        "This work is in the public domain",
    ],
}

# Text that often precedes or follows a statement, used to augment the training examples.
PREFIXES = [
    "",
    "",
    "This work is",
    "This program is free software,",
    "The text is",
    "Copyright (c) 2019 the authors.",
]
SUFFIXES = [
    "",
    "",
    "version 3",
    "version 2.0",
    "4.0",
    "4.0 International License",
    "or any later version",
    "license",
]

# Negative examples that resemble licence statements.
HARD_NEGATIVES = [
    "She renewed her driving license last year",
    "The bar is licensed to sell wine",
    "He studied at MIT and at Berkeley",
    "The Apache server did not start",
    "The general public was not admitted to the library",
    "All seats are reserved for members",
    "Human rights apply to all",
    "The prisoner was released under supervision",
    "Rent is due under the terms of the lease",
    "The novel was published under another name",
    "Permission to land was granted",
    "The eclipse was visible from the commons",
    "This software is not free of errors",
]


def build_licence_templates() -> dict[str, list[str]]:
    """Return each family's templates (grant and name combinations, plus clauses). A paragraph must match one."""
    return {
        family: [
            f"{grant} {name}"
            for name in LICENCE_NAMES.get(family, ())
            for grant in GRANT_PHRASES
        ]
        + CLAUSES.get(family, [])
        for family in sorted(LICENCE_NAMES | CLAUSES)
    }
