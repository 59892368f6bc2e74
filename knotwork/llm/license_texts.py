"""Training data for the licence classifier: public licence texts and common notice formats."""

from importlib.resources import files
from importlib.resources.abc import Traversable

# Aliases for each licence family, without version suffixes.
LICENSE_NAMES = {
    "agpl": (
        "GNU Affero General Public License",
        "Affero General Public License",
        "Affero GPL",
        "GNU AGPL",
        "AGPL",
    ),
    "apache": ("Apache License", "Apache Software License", "Apache-2.0"),
    "bsd": (
        "BSD License",
        "New BSD License",
        "BSD 3-Clause License",
        "BSD-2-Clause",
        "BSD-style license",
        "BSD",
    ),
    "cc-by": (
        "Creative Commons Attribution",
        "Creative Commons Attribution License",
        "CC BY",
    ),
    "cc-by-nc": (
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike License",
        "Creative Commons Attribution Non-Commercial",
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
    ),
    "cc-by-nd": (
        "Creative Commons Attribution-NoDerivatives",
        "Creative Commons Attribution-NoDerivs",
        "CC BY-ND",
    ),
    "cc-by-sa": (
        "Creative Commons Attribution-ShareAlike",
        "Creative Commons Attribution-Share Alike",
        "CC BY-SA",
    ),
    "cddl": ("Common Development and Distribution License", "CDDL"),
    "epl": ("Eclipse Public License", "EPL"),
    "gpl": ("GNU General Public License", "General Public License", "GNU GPL", "GPL"),
    "isc": ("ISC License", "ISC"),
    "lgpl": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "Lesser General Public License",
        "Lesser GPL",
        "GNU LGPL",
        "LGPL",
    ),
    "mit": ("MIT License", "MIT", "Expat License"),
    "mpl": ("Mozilla Public License", "MPL"),
    "psf": ("Python Software Foundation License", "PSF License", "PSF-2.0"),
    "public-domain": ("Creative Commons Zero", "CC0", "Unlicense"),
    "zlib": ("zlib License", "zlib/libpng License", "Zlib"),
}

# Suffixes that may follow a licence name.
VERSION_SUFFIXES = (
    "",
    "",
    "",
    " 2.0",
    ", Version 2.0",
    " v3",
    "-3.0-or-later",
    "-2.0-only",
    " 4.0 International",
    " license",
)

# Notices without a licence name, keyed by family and then by confirming phrase. The placeholder _ stands
# for any out-of-vocabulary word.
DECLARATIONS = {
    "proprietary": {
        "all rights reserved": (
            "{}.",
            "Copyright 2020 _ _. {}.",
            "(c) 2020 _ Inc. {}.",
            "Copyright (C) _, {} by _.",
        ),
        "unauthorized copying": (
            "{} of this file, via any medium, is strictly prohibited.",
            "{} or distribution is prohibited.",
        ),
        "proprietary and confidential": (
            "{}.",
            "This software is the {} information of _ Inc.",
        ),
        "no part of this": (
            "{} publication may be reproduced without the prior written permission of the publisher.",
            "{} book may be reproduced, stored or transmitted in any form or by any means without permission.",
        ),
    },
    "public-domain": {
        "public domain": (
            "This work is dedicated to the {}.",
            "This file is in the {}.",
            "This code has been placed in the {} by its author.",
            "Written by _ _ and released into the {}.",
            "License: {}",
        ),
    },
}

# Sentences that grant a licence by name.
NOTICES = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "This work is licensed under a {}.",
    "Text is available under the {}; additional terms may apply.",
    "Distributed under the terms of the {}.",
    "This source code is subject to the terms of the {}.",
    "Use of this source code is governed by a {} that can be found in the LICENSE file.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {}.",
    "SPDX-License-Identifier: {}",
    "License: {}",
    "@license {}",
    "Copyright 2020 _ _ SPDX-License-Identifier: {}",
    "_ is open source software, licensed under the {}. See LICENSE for details.",
    "This program and the accompanying materials are made available under the terms of the {}.",
    "The contents of this file are subject to the {}.",
    "You may use, copy and share it under the conditions of the {}.",
    "The data is published under {}.",
    "The documentation is provided under a {}.",
    "Image by _ _, shared under {}.",
    "This package is covered by the {}.",
    "All other files are under the {}.",
    "_ is {} licensed.",
    "This is an open access article distributed under the {}, which permits use in any medium.",
    "Permission is granted to copy, distribute and/or modify this document under the terms of the {}.",
    "The license of this project is the {}.",
    "This library is free software, distributed under the {}.",
    "The library and this program are both {} licensed.",
    "This software and its modules may be used under the {}.",
)

# Headings, which count as a grant only if the licence name is spelled out.
HEADINGS = ("{}", "The {}", "{} Copyright (c) 2020 _ _", "Copyright 2020 _ _, {}.")

# Sentences that grant two licences.
DUAL_NOTICES = (
    "SPDX-License-Identifier: {} OR {}",
    "License: {} and {}",
    "Dual licensed under the {} and {} licenses.",
    "Licensed under either the {} or the {}, at your option.",
    "The code is released under the {}. The images are available under {}.",
    "This file is distributed under the {}, with portions under the {}.",
)

# Synthetic negative examples that mention a licence without granting it.
MENTIONS = (
    "The {} is a popular choice for free software.",
    "She wrote an essay about the {}.",
    "What is the difference between the {} and other licenses?",
    "The court ruled that the {} is enforceable.",
    "The history of the {} goes back to 1990.",
    "Critics say that the {} is a license designed for lawyers.",
    "We discussed the {} at the meeting.",
    "This text resembles the {}, which is a copyleft license.",
    "Have you read the {}?",
    "A new draft of the {} was published last year.",
    "Many companies avoid the {}, and others prefer it.",
    "He compared the {} with a recipe.",
)

# Placeholder names for licences outside the known families.
OTHER_LICENSE_NAMES = (
    "_ License",
    "_ _ License",
    "_ Public License",
    "_ Software License",
    "_ Open _ License",
    "_ Free _ License",
    "_ License Agreement",
)

# Synthetic hard negatives: ordinary sentences that share vocabulary with licence texts.
COUNTEREXAMPLES = (
    "She studied at MIT.",
    "Er kommt mit der Bahn.",
    "Mit etwas Glück kommt sie mit.",
    "The Apache server was released in version 2.0 last year.",
    "You need a license to drive, and the fee is modest.",
    "The prisoner was released under guard.",
    "The park is open to the general public, free of charge.",
    "All seats are reserved, and the rights of passengers are protected.",
    "The library holds a copy of this publication.",
    "This work is creative, and the commons are available to any person.",
    "A licensed electrician may modify the wiring under the terms of the contract.",
    "The source code of this program is in one text file.",
    "The eclipse was an international event.",
    "The software runs on BSD and GNU systems, and in Mozilla browsers.",
    "The domain was distributed without permission in 2020.",
    "The bar lost its liquor license.",
    "The casino was licensed under the gaming law.",
    "A nurse who is licensed under this act may work in any hospital.",
    "They applied for a marriage license under the old rules.",
    "The pilot showed the officer her license and was allowed to go.",
    "A hunting license is available at the town hall, subject to the usual conditions.",
    "The license plate was found under the bridge.",
    "Doctors are licensed by the state, and the license must be renewed every year.",
    "The album was released under a different name.",
    "The report was published under the title of the original work.",
    "Food was distributed under the supervision of the mayor.",
    "The files are under the desk, and all other documents are available on request.",
    "Grants are available under the new program.",
    "The damage is covered by the insurance, subject to the terms of the policy.",
    "The island is governed by a council that can be found in the capital.",
    "Under the terms of the peace agreement both parties must withdraw.",
    "This file is not up to date.",
    "Copyright 2020 _ _",
    "Copyright (c) 2020 _ Inc.",
    "See the file for more details.",
    "The function returns a copy of the object, which you may modify without changing the original.",
    "To install the software, download the source code and follow the instructions in the documentation.",
    "If you use this version of the library, you must link the program with the following files.",
    "The following conditions must be met before the application can be used in any other way.",
    "For example, the name of the author is included in the header of each file of the package.",
    "This section describes the interface, and the next one gives additional information about the data.",
    "Each user has the right to access the network, provided that the system is running.",
    "In the event of fire, leave the building by the means described in the notice above.",
    "The company makes no claim about the quality or performance of the product in the report.",
    "A third party was responsible for the loss of data, and the result of the action is known.",
    "It is possible to combine the modules in any form, as long as they have the same purpose.",
    "The author of the work received a patent for a machine that makes copies of keys.",
)

# Negation and hedge cues. The rest of the clause after a cue is treated as negated or merely illustrative.
HEDGES = (
    "not",
    "never",
    "no longer",
    "neither",
    "nor",
    "unlike",
    "such as",
    "rather than",
    "instead of",
    "compatible with",
    "incompatible with",
    "formerly",
    "previously",
)

# Excluded from unigram features, but still used in bigrams.
STOP_WORDS = frozenset(
    """0 a about after all also an and any are as at be been before both but by can do does each either for from
    had has have he her here his how i if in into is it its may more most must no not of on one only or other our
    out over s same shall she should so some such than that the their them then there these they this those to
    too two up us v via was we were what when where which while who will with without would you your""".split()
)

# Maps each template that stores only its additions to the base template it extends.
BASE_TEMPLATES = {"AGPL-3.0": "GPL-3.0"}

Templates = dict[str, dict[str, str]]


def load_templates(folder: Traversable | None = None) -> Templates:
    """Load ``<folder>/<family>/<name>.txt`` files, keyed by family and name. Defaults to the bundled templates."""
    folder = folder or files(__package__) / "license_templates"
    paths = sorted(
        (subdir.name, file.name)
        for subdir in folder.iterdir()
        if subdir.is_dir()
        for file in subdir.iterdir()
    )
    texts = {
        file.removesuffix(".txt"): (folder / family / file).read_text("utf-8")
        for family, file in paths
    }
    templates: Templates = {}
    for family, file in paths:
        name = file.removesuffix(".txt")
        templates.setdefault(family, {})[
            name
        ] = f"{texts[name]}\n{texts.get(BASE_TEMPLATES.get(name), '')}"
    return templates
