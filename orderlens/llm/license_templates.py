"""Notice templates for licence detection, based on the published text of each licence."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence notice with its required key phrases in braces. The first one anchors the match."""

    label: str
    text: str


# Phrases that identify a licence regardless of context.
BASE_TEMPLATES = (
    LicenseTemplate("mit", "{under the MIT license}"),
    LicenseTemplate("apache-2", "{Apache License, Version 2}"),
    LicenseTemplate("cc-by-nc", "{CC BY-NC}"),
)

_NAME_TEMPLATES = (
    LicenseTemplate("agpl-3", "{GNU Affero General Public License, version 3}"),
    LicenseTemplate("all-rights-reserved", "{All rights reserved}"),
    LicenseTemplate("cc-by", "{CC BY 4.0}"),
    LicenseTemplate("cc-by", "{Creative Commons Attribution 4.0}"),
    LicenseTemplate("cc-by-nc", "{Creative Commons Attribution-NonCommercial}"),
    LicenseTemplate("cc-by-nd", "{CC BY-ND}"),
    LicenseTemplate("cc-by-sa", "{CC BY-SA}"),
    LicenseTemplate("cc-by-sa", "{Creative Commons Attribution-ShareAlike}"),
    LicenseTemplate("cc0", "{CC0 1.0}"),
    LicenseTemplate("gpl-2", "{GNU General Public License, version 2}"),
    LicenseTemplate("gpl-3", "{GNU General Public License, version 3}"),
    LicenseTemplate("lgpl", "{GNU Lesser General Public License}"),
    LicenseTemplate("mpl-2", "{Mozilla Public License Version 2.0}"),
)

# Maps our labels to their SPDX identifiers.
_SPDX_IDENTIFIERS = {
    "agpl-3": "AGPL-3.0",
    "apache-2": "Apache-2.0",
    "bsd": "BSD-2-Clause",
    "bsd-3-clause": "BSD-3-Clause",
    "gpl-2": "GPL-2.0",
    "gpl-3": "GPL-3.0",
    "isc": "ISC",
    "lgpl": "LGPL",
    "mit": "MIT",
    "mpl-2": "MPL-2.0",
}

_NOTICE_TEMPLATES = (
    LicenseTemplate(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification,"
        " {are permitted} provided that the following conditions are met",
    ),
    LicenseTemplate(
        "bsd-3-clause",
        "nor the names of its contributors may be used to {endorse or promote products} derived"
        " from this software {without specific prior written permission}",
    ),
    *(
        LicenseTemplate(
            f"gpl-{version}",
            "you can redistribute it and/or modify it under the terms of the"
            " {GNU General Public License} as published by the Free Software Foundation, either"
            f" {{version {version}}} of the License, or (at your option) any later version",
        )
        for version in (2, 3)
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose"
        " {with or without fee} {is hereby granted}, provided that the above copyright notice and"
        " this permission notice appear in all copies",
    ),
    LicenseTemplate(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " {without restriction}",
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}",
    ),
    LicenseTemplate(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
)

_SPDX_TAG_TEMPLATES = tuple(
    LicenseTemplate(label, f"{{SPDX-License-Identifier: {spdx_id}}}")
    for label, spdx_id in _SPDX_IDENTIFIERS.items()
)

TEMPLATES = (
    *BASE_TEMPLATES,
    *_NAME_TEMPLATES,
    *_SPDX_TAG_TEMPLATES,
    *_NOTICE_TEMPLATES,
)
