"""Text templates for detecting license notices in documents."""

# GNU license titles and versions, keyed by SPDX identifier.
_GNU = {
    "GPL-1.0": ("GNU General Public License", "1"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

# Creative Commons condition codes with their full names, and the jurisdiction of each version.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_JURISDICTIONS = {"3.0": "Unported", "4.0": "International"}


def _creative_commons_names(code: str, version: str) -> list[str]:
    title = (
        _CC_CONDITIONS[code]
        if version == "4.0"
        else _CC_CONDITIONS[code].replace("NoDerivatives", "NoDerivs")
    )
    return [
        f"CC {code} {version}",
        f"a Creative Commons {title} {version} {_CC_JURISDICTIONS[version]} License",
    ]


# License names as they appear in notices, keyed by SPDX identifier.
_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": [
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "MPL-2.0": ["the Mozilla Public License 2.0"],
    "CC0-1.0": ["CC0 1.0"],
    **{
        spdx: [
            f"the {title}, version {version}",
            f"the GNU {spdx.split('-')[0]} v{version}",
        ]
        for spdx, (title, version) in _GNU.items()
    },
    **{
        f"CC-{code}-{version}": _creative_commons_names(code, version)
        for code in _CC_CONDITIONS
        for version in _CC_JURISDICTIONS
    },
}

# Identifier for "All rights reserved", which also precedes most license grants.
PROPRIETARY_LICENSE = "LicenseRef-Proprietary"

# Maps a license to another license that contains its entire text.
CONTAINED_IN = {"BSD-2-Clause": "BSD-3-Clause"}

# Phrases that precede the license name in a one-line notice.
_OPENINGS = [
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
]

# Notices without a license name, plus standard headers and grant clauses from the license texts.
_PASSAGES = [
    (PROPRIETARY_LICENSE, "All rights reserved."),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        ' associated documentation files (the "Software"), to deal in the Software without restriction, including'
        " without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell"
        " copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the"
        " following conditions:",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
        " compliance with the License. You may obtain a copy of the License at",
    ),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met:",
    ),
    (
        "BSD-3-Clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or"
        " promote products derived from this software without specific prior written permission.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "MPL-1.1",
        'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License")',
    ),
    *[
        (
            f"GFDL-{version}",
            "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free"
            f" Documentation License, Version {version} or any later version published by the Free Software Foundation",
        )
        for version in ("1.2", "1.3")
    ],
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    (
        "CC0-1.0",
        "To the greatest extent permitted by, but not in contravention of, applicable law, Affirmer hereby overtly,"
        " fully, permanently, irrevocably and unconditionally waives, abandons, and surrenders all of Affirmer's"
        " Copyright and Related Rights",
    ),
    (
        "LGPL-3.0",
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of"
        " the GNU General Public License, supplemented by the additional permissions listed below.",
    ),
    *[
        (
            spdx,
            f"This {work_type} is free software: you can redistribute it and/or modify it under the terms of the {title}"
            f" as published by the Free Software Foundation, either version {version} of the License, or (at your"
            " option) any later version.",
        )
        for spdx, (title, version) in _GNU.items()
        for work_type in ("program", "library")
    ],
]

# (license identifier, template text) pairs. A license can have several templates.
TEMPLATES = (
    *[
        (spdx, f"{prefix} {name}")
        for spdx, names in _NAMES.items()
        for name in names
        for prefix in _OPENINGS
    ],
    *[(spdx, f"SPDX-License-Identifier: {spdx}") for spdx in _NAMES],
    *_PASSAGES,
)
