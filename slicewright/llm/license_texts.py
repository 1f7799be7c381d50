"""Names of public licenses, with short excerpts from their texts and standard notices."""

from typing import NamedTuple

UNKNOWN = "unknown"
PROPRIETARY = "proprietary"


class LicenseFamily(NamedTuple):
    """Templates for a license family: its names, short identifiers, and passages that declare it."""

    names: tuple[str, ...]
    tags: tuple[str, ...]
    passages: tuple[str, ...]


def _build_gnu_family(
    titles: tuple[str, ...], acronym: str, versions: tuple[str, ...], *preambles: str
) -> LicenseFamily:
    notices = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the {} as "
        "published by the Free Software Foundation.",
        "You should have received a copy of the {} along with this program.",
    )
    templates = "{0}-{1}", "{0}v{2}", "{0} v{2}"
    tags = (
        template.format(acronym, version, version.removesuffix(".0"))
        for version in versions
        for template in templates
    )
    passages = (notice.format(title) for title in titles for notice in notices)
    return LicenseFamily(
        (*titles, f"GNU {acronym}", f"{acronym} license"),
        (acronym, *tags),
        (*passages, *preambles),
    )


def _build_creative_commons_family(*variants: tuple[str, str]) -> LicenseFamily:
    templates = ("CC {1}", "Creative Commons {0}", "creativecommons.org/licenses/{1}")
    return LicenseFamily(
        tuple(
            template.format(*variant) for variant in variants for template in templates
        ),
        (),
        (),
    )


FAMILIES = {
    "MIT": LicenseFamily(
        ("MIT License", "MIT licence", "Expat License"),
        ("MIT",),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files, to deal in the Software without restriction.",
            "Including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so.",
            "The above copyright notice and this permission notice shall be included in all copies or "
            "substantial portions of the Software.",
        ),
    ),
    "Apache": LicenseFamily(
        ("Apache License", "Apache Software License"),
        ("Apache-2.0", "Apache 2"),
        (
            "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance "
            "with the License.",
            "Unless required by applicable law or agreed to in writing, software distributed under the "
            "License is distributed on an AS IS BASIS, without warranties or conditions of any kind.",
            "Each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, "
            "royalty-free, irrevocable copyright license to reproduce, prepare Derivative Works of.",
        ),
    ),
    "BSD": LicenseFamily(
        ("BSD License", "BSD licence", "BSD-style license"),
        ("BSD-2-Clause", "BSD-3-Clause", "3-clause BSD"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met.",
            "Redistributions of source code must retain the above copyright notice, this list of conditions "
            "and the following disclaimer.",
        ),
    ),
    "ISC": LicenseFamily(
        ("ISC License",),
        ("ISC",),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted.",
            "With or without fee is hereby granted, provided that the above copyright notice and this permission "
            "notice appear in all copies.",
        ),
    ),
    "Zlib": LicenseFamily(
        ("zlib License", "zlib/libpng License"),
        (),
        (
            "Permission is granted to anyone to use this software for any purpose, including commercial "
            "applications, and to alter it and redistribute it freely, subject to the following restrictions.",
        ),
    ),
    "GPL": _build_gnu_family(
        ("GNU General Public License",),
        "GPL",
        ("2.0", "3.0"),
        "By contrast, the GNU General Public License is intended to guarantee your freedom to share and change.",
    ),
    "LGPL": _build_gnu_family(
        ("GNU Lesser General Public License", "GNU Library General Public License"),
        "LGPL",
        ("2.1", "3.0"),
        "This license, the Lesser General Public License, applies to some specially designated software packages.",
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 "
        "of the GNU General Public License, supplemented by the additional permissions listed below.",
    ),
    "AGPL": _build_gnu_family(
        ("GNU Affero General Public License",),
        "AGPL",
        ("3.0",),
        "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, "
        "specifically designed to ensure cooperation with the community in the case of network server software.",
    ),
    "GFDL": LicenseFamily(
        ("GNU Free Documentation License", "GNU FDL"),
        ("GFDL", "GFDL-1.3"),
        (
            "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
            "Documentation License, Version 1.3 or any later version published by the Free Software Foundation.",
            "The purpose of this License is to make a manual, textbook, or other functional and useful document "
            "free in the sense of freedom.",
        ),
    ),
    "MPL": LicenseFamily(
        ("Mozilla Public License",),
        ("MPL-2.0", "MPL-1.1"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy "
            "of the MPL was not distributed with this file, You can obtain one.",
            "The contents of this file are subject to the Mozilla Public License Version 1.1; you may not use "
            "this file except in compliance with the License.",
        ),
    ),
    "EPL": LicenseFamily(
        ("Eclipse Public License",),
        ("EPL-2.0", "EPL-1.0"),
        (
            "This program and the accompanying materials are made available under the terms of the Eclipse "
            "Public License which accompanies this distribution.",
        ),
    ),
    "Artistic": LicenseFamily(
        ("Artistic License",),
        ("Artistic-2.0",),
        (
            "The intent of this document is to state the conditions under which a Package may be copied, such "
            "that the Copyright Holder maintains some semblance of artistic control.",
        ),
    ),
    "CC-BY": _build_creative_commons_family(("Attribution", "BY")),
    "CC-BY-SA": _build_creative_commons_family(
        ("Attribution-ShareAlike", "BY-SA"), ("Attribution-Share Alike", "BY-SA")
    ),
    "CC-BY-ND": _build_creative_commons_family(("Attribution-NoDerivatives", "BY-ND")),
    "CC-BY-NC": _build_creative_commons_family(
        ("Attribution-NonCommercial", "BY-NC"),
        ("Attribution-NonCommercial-ShareAlike", "BY-NC-SA"),
        ("Attribution-NonCommercial-NoDerivatives", "BY-NC-ND"),
    ),
    "public-domain": LicenseFamily(
        ("CC0 1.0 Universal", "Creative Commons Zero", "Public Domain Dedication"),
        ("CC0", "CC0-1.0", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is in the public domain.",
            "This file is in the public domain.",
            "This work has been dedicated to the public domain by its author.",
            "To the extent possible under law, the author has waived all copyright and related or neighboring rights.",
            "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and "
            "surrenders all of Affirmer's Copyright and Related Rights.",
        ),
    ),
    PROPRIETARY: LicenseFamily(
        (),
        (),
        (
            "All rights reserved.",
            "Proprietary and confidential.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
            "No part of this publication may be reproduced or transmitted in any form or by any means "
            "without the prior written permission of the publisher.",
        ),
    ),
}

# Names of public licenses that do not belong to any family above.
OTHER_LICENCES = (
    "Academic Free License",
    "Boost Software License",
    "Business Source License",
    "Common Development and Distribution License",
    "Common Public License",
    "Educational Community License",
    "European Union Public Licence",
    "GNU All-Permissive License",
    "LaTeX Project Public License",
    "Nethack General Public License",
    "Open Data Commons Attribution License",
    "Open Government Licence",
    "Open Publication License",
    "Python Software Foundation License",
    "Server Side Public License",
    "SIL Open Font License",
)

# Boilerplate clauses shared by many license families.
COMMON_CLAUSES = (
    "Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is "
    "not allowed.",
    "The software is provided as is, without warranty of any kind, express or implied, including but not limited "
    "to the warranties of merchantability, fitness for a particular purpose and noninfringement.",
    "In no event shall the authors or copyright holders be liable for any claim, damages or other liability.",
    "This program is distributed in the hope that it will be useful, but without any warranty.",
    "Either version 2 of the License, or (at your option) any later version.",
    "If not, write to the Free Software Foundation.",
    "You may not copy, modify, sublicense, or distribute the Program except as expressly provided under this License.",
    "You may obtain a copy of the License at the address below.",
    "Subject to the terms and conditions of this License.",
)
# License passages that only refer to another license, mapped to the referenced license's family.
CROSS_REFERENCES = {
    "Most GNU software, including some libraries, is covered by the ordinary GNU General Public License.": "GPL",
    "You may opt to apply the terms of the ordinary GNU General Public License instead of this License.": "GPL",
    "It complements the GNU General Public License, which is a copyleft license designed for free software.": "GPL",
    "If this is what you want to do, use the GNU Lesser General Public License instead of this License.": "LGPL",
    "You have permission to link or combine any covered work with a work licensed under version 3 of the GNU "
    "Affero General Public License into a single combined work.": "AGPL",
}
