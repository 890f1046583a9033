"""Reference texts used to train the licence classifier and to check its predictions."""

from __future__ import annotations

from typing import NamedTuple


class LicenceFamily(NamedTuple):
    """A licence family: the ``names`` that notices use for it, and ``clauses`` from its licence texts."""

    names: tuple[str, ...]
    clauses: tuple[str, ...] = ()


PROPRIETARY = "proprietary"


def _creative_commons_family(code: str, *terms: str) -> LicenceFamily:
    full_name = "-".join(("Attribution", *terms))
    names = (f"CC {code}", f"Creative Commons {code}", f"Creative Commons {full_name}")
    return LicenceFamily(
        names, (f"Creative Commons {full_name} 4.0 International Public License",)
    )


# Well-known licences by family. The clauses are quoted from the licences' public texts.
FAMILIES = {
    "agpl": LicenceFamily(
        ("GNU Affero General Public License", "GNU AGPL", "AGPL", "AGPLv3"),
        (
            "You should have received a copy of the GNU Affero General Public License along with this program.",
        ),
    ),
    "apache": LicenceFamily(
        ("Apache License", "Apache Software License", "Apache-2.0"),
        (
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
            "Unless required by applicable law or agreed to in writing, software distributed under the License"
            ' is distributed on an "AS IS" BASIS',
        ),
    ),
    "bsd": LicenceFamily(
        ("BSD License", "BSD-2-Clause", "BSD-3-Clause", "BSD-style license"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted"
            " provided that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice",
        ),
    ),
    "cc-by": _creative_commons_family("BY"),
    "cc-by-nc": _creative_commons_family("BY-NC", "NonCommercial"),
    "cc-by-nc-nd": _creative_commons_family(
        "BY-NC-ND", "NonCommercial", "NoDerivatives"
    ),
    "cc-by-nc-sa": _creative_commons_family("BY-NC-SA", "NonCommercial", "ShareAlike"),
    "cc-by-nd": _creative_commons_family("BY-ND", "NoDerivatives"),
    "cc-by-sa": _creative_commons_family("BY-SA", "ShareAlike"),
    "gpl": LicenceFamily(
        ("GNU General Public License", "GNU GPL", "GPL", "GPLv2", "GPLv3"),
        (
            "You should have received a copy of the GNU General Public License along with this program.",
        ),
    ),
    "isc": LicenceFamily(
        ("ISC License", "ISC"),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without"
            " fee is hereby granted",
        ),
    ),
    "lgpl": LicenceFamily(
        (
            "GNU Lesser General Public License",
            "GNU Library General Public License",
            "GNU LGPL",
            "LGPL",
        ),
        (
            "You should have received a copy of the GNU Lesser General Public License along with this library",
        ),
    ),
    "mit": LicenceFamily(
        ("MIT License", "MIT", "Expat License"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
            " associated documentation files",
            "The above copyright notice and this permission notice shall be included in all copies or"
            " substantial portions of the Software.",
        ),
    ),
    "mpl": LicenceFamily(
        ("Mozilla Public License", "MPL"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    PROPRIETARY: LicenceFamily(
        (),
        (
            "All rights reserved.",
            "Proprietary and confidential.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
            "No part of this publication may be reproduced without prior written permission.",
        ),
    ),
    "public-domain": LicenceFamily(
        ("CC0", "Creative Commons Zero", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is dedicated to the public domain.",
        ),
    ),
}

# Templates for licence notices; the placeholder takes the licence name.
GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "This work is licensed under a {} license.",
    "This project is licensed under the {}.",
    "Text is available under the {}; additional terms may apply.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {}.",
    "Use of this source code is governed by a {} that can be found in the LICENSE file.",
    "SPDX-License-Identifier: {}",
    "License: {}",
)

# Version suffixes appended to a licence name.
VERSIONS = (
    "",
    "",
    " 1.0",
    " 2.0",
    " 3.0",
    " 4.0",
    " 4.0 International",
    ", Version 2.0",
    ", version 3",
    " v2.1 or later",
)

# Copyright notices that often precede a licence grant without changing it.
COPYRIGHT_NOTICES = (
    "Copyright (c) the authors.",
    "Copyright the contributors. All rights reserved.",
)

# Synthetic hard negatives: sentences that use licence vocabulary but are not licence notices.
NEGATIVE_EXAMPLES = (
    "They studied at MIT and then worked for a public library.",
    "The Apache web server is running version 2.0 of the module.",
    "You need a fishing license to use the lake.",
    "The city may license taxis under new terms.",
    "The gnu is an antelope that the general public can see in any zoo.",
    "A table is reserved for all of you.",
    "Human rights apply to all without conditions.",
    "The film was released under another title.",
    "Please cc me by mail with a copy of the file.",
    "The source code of this program is in the project documentation.",
    "This software runs on BSD and on Mozilla browsers.",
    "Creative work is in the public interest and free of charge.",
    "Version 3.0 or later is required, and 4.0 is available.",
    "The domain is subject to international law.",
)
