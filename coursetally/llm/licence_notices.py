"""Default training data for the licence classifier."""

from typing import NamedTuple


class LicenceTemplate(NamedTuple):
    family: str
    licence: str
    text: str


# The Creative Commons licences: family, abbreviation and conditions.
_CREATIVE_COMMONS_VARIANTS = [
    ("cc-by", "BY", "Attribution"),
    ("cc-by-sa", "BY-SA", "Attribution-ShareAlike"),
    ("cc-by-nd", "BY-ND", "Attribution-NoDerivatives"),
    ("cc-by-nc", "BY-NC", "Attribution-NonCommercial"),
    ("cc-by-nc", "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("cc-by-nc", "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]
_CREATIVE_COMMONS_LICENCES = [
    (
        family,
        f"CC-{abbreviation}-{version}".rstrip("-"),
        [f"CC {abbreviation} {version}", f"Creative Commons {conditions} {version}"],
    )
    for family, abbreviation, conditions in _CREATIVE_COMMONS_VARIANTS
    for version in ("", "3.0", "4.0")
]

# Family, SPDX identifier (unversioned if the notice gives no version), and the names used in notices.
_LICENCE_NAMES = [
    ("mit", "MIT", ["MIT License", "Expat License"]),
    ("apache", "Apache-2.0", ["Apache License, Version 2.0", "Apache 2.0 license"]),
    ("bsd", "BSD", ["BSD License", "BSD-style license"]),
    ("bsd", "BSD-2-Clause", ["BSD 2-Clause License", "Simplified BSD License"]),
    ("bsd", "BSD-3-Clause", ["BSD 3-Clause License", "New BSD License"]),
    ("isc", "ISC", ["ISC License"]),
    ("gpl", "GPL", ["GNU General Public License", "GPL"]),
    (
        "gpl",
        "GPL-2.0",
        ["GNU General Public License, version 2", "GNU GPL v2", "GPLv2"],
    ),
    (
        "gpl",
        "GPL-3.0",
        ["GNU General Public License, version 3", "GNU GPL v3", "GPLv3"],
    ),
    (
        "lgpl",
        "LGPL-2.1",
        ["GNU Lesser General Public License, version 2.1", "GNU LGPL v2.1"],
    ),
    (
        "lgpl",
        "LGPL-3.0",
        ["GNU Lesser General Public License, version 3", "GNU LGPL v3"],
    ),
    (
        "agpl",
        "AGPL-3.0",
        ["GNU Affero General Public License, version 3", "GNU AGPL v3"],
    ),
    ("gfdl", "GFDL-1.3", ["GNU Free Documentation License, Version 1.3", "GNU FDL"]),
    ("mpl", "MPL-2.0", ["Mozilla Public License, v. 2.0", "MPL 2.0"]),
    ("epl", "EPL-2.0", ["Eclipse Public License 2.0", "EPL 2.0"]),
    *_CREATIVE_COMMONS_LICENCES,
    (
        "public-domain",
        "CC0-1.0",
        ["CC0 1.0 Universal Public Domain Dedication", "CC0 1.0"],
    ),
    ("public-domain", "Unlicense", ["Unlicense"]),
]

# Common notice formats, with a placeholder for the licence name.
_NOTICE_FORMATS = [
    "Licensed under {}.",
    "Licensed under the {}.",
    "This work is licensed under a {}.",
    "This project is published under the {}.",
    "Released under {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "Content is available under {} unless otherwise noted.",
    "Use of this source code is governed by a {}.",
]

# Characteristic sentences from the licence texts and their standard file headers.
_LICENCE_TEXT_TEMPLATES = [
    LicenceTemplate(
        "mit",
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files, to deal in the Software without restriction",
    ),
    LicenceTemplate(
        "apache",
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with"
        " the License.",
    ),
    LicenceTemplate(
        "bsd",
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted"
        " provided that the following conditions are met",
    ),
    LicenceTemplate(
        "bsd",
        "BSD-3-Clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or"
        " promote products derived from this software without specific prior written permission.",
    ),
    LicenceTemplate(
        "isc",
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
        " is hereby granted",
    ),
    *(
        LicenceTemplate(
            family,
            licence,
            "This program is free software: you can redistribute it and/or modify it under the terms of the"
            f" GNU {name} as published by the Free Software Foundation,"
            f" either version {version} of the License",
        )
        for family, licence, name, version in [
            ("gpl", "GPL-2.0", "General Public License", "2"),
            ("gpl", "GPL-3.0", "General Public License", "3"),
            ("lgpl", "LGPL-2.1", "Lesser General Public License", "2.1"),
            ("lgpl", "LGPL-3.0", "Lesser General Public License", "3"),
            ("agpl", "AGPL-3.0", "Affero General Public License", "3"),
        ]
    ),
    LicenceTemplate(
        "mpl",
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenceTemplate(
        "public-domain",
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenceTemplate(
        "public-domain",
        "LicenseRef-Public-Domain",
        "This work is dedicated to the public domain.",
    ),
    LicenceTemplate("proprietary", "LicenseRef-Proprietary", "All rights reserved."),
    LicenceTemplate(
        "proprietary",
        "LicenseRef-Proprietary",
        "Copyright (c) the authors. All rights reserved.",
    ),
    LicenceTemplate(
        "proprietary", "LicenseRef-Proprietary", "Alle Rechte vorbehalten."
    ),
    LicenceTemplate("proprietary", "LicenseRef-Proprietary", "Tous droits réservés."),
    LicenceTemplate(
        "proprietary", "LicenseRef-Proprietary", "Todos los derechos reservados."
    ),
    LicenceTemplate(
        "proprietary",
        "LicenseRef-Proprietary",
        "No part of this publication may be reproduced or transmitted without prior written permission.",
    ),
]

TEMPLATES = [
    *_LICENCE_TEXT_TEMPLATES,
    *(
        LicenceTemplate(family, licence, name)
        for family, licence, (name, _) in _CREATIVE_COMMONS_LICENCES
        if "." in name
    ),
    *(
        LicenceTemplate(family, licence, f"{tag}: {licence}")
        for family, licence, _ in _LICENCE_NAMES
        for tag in ("License", "SPDX-License-Identifier")
    ),
    *(
        LicenceTemplate(family, licence, notice_format.format(name))
        for family, licence, names in _LICENCE_NAMES
        for name in names
        for notice_format in _NOTICE_FORMATS
    ),
]

# Negative examples: unrelated sentences that share words with notices, and notices for unlisted licences.
HARD_NEGATIVES = [
    "She studied physics at MIT and teaches there now.",
    "The Apache web server, version 2.0, was released in April.",
    "You need a driving license to rent a car.",
    "The museum is open to the general public, free of charge.",
    "Drivers must be licensed under the laws of their state.",
    "All seats are reserved for members.",
    "Human rights belong to all people.",
    "The gnu is a large antelope.",
    "Version 3 of the software is available for download.",
    "Mozilla published version 4.0 of its browser.",
    "The eclipse was visible from every public park.",
    "The House of Commons debated the creative industries.",
    "Please cc the whole team by Monday.",
    "The kernel of this system derives from BSD.",
    "The prisoners were released under the terms of the treaty.",
    "Permission to build was granted without conditions.",
    "Register a domain and point it to a public address.",
    "The attribution of this work to the painter is disputed.",
    "This project is distributed over several international offices.",
    "Copy the source files and modify the documentation.",
    *(
        notice_format.format(name)
        for name in (
            "Example License",
            "Sample Public License, version 2",
            "Other License 3.0",
            "agreement",
        )
        for notice_format in _NOTICE_FORMATS
    ),
]
