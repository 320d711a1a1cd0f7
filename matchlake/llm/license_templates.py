"""Notices and boilerplate text of common licenses, labelled with their SPDX identifiers."""

from typing import NamedTuple


class Template(NamedTuple):
    """Reference text for a license. ``form`` distinguishes templates of the same license."""

    license: str
    form: str
    text: str


# Maps Creative Commons license abbreviations to their full names.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# The name and version of each GNU license, followed by the recommended license header.
_GNU = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}
_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the
    GNU {} as published by the Free Software Foundation, either version {} of the License, or (at
    your option) any later version."""

# Official BSD license text: the two shared clauses, then the extra clause of BSD-3-Clause.
_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met:
    1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors
    may be used to endorse or promote products derived from this software without specific prior
    written permission."""

# Common notices and official grant text for the remaining licenses.
_BASE_TEMPLATES = (
    Template("LicenseRef-Proprietary", "notice", "All rights reserved"),
    Template("MIT", "notice", "under the MIT License"),
    Template(
        "MIT",
        "grant",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    ),
    Template("Apache-2.0", "notice", "Apache License, Version 2.0"),
    Template("Apache-2.0", "address", "apache.org/licenses/LICENSE-2"),
    Template("BSD-2-Clause", "notice", "BSD 2-Clause License"),
    Template("BSD-2-Clause", "grant", _BSD_CONDITIONS),
    Template("BSD-3-Clause", "notice", "BSD 3-Clause License"),
    Template("BSD-3-Clause", "grant", f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}"),
    Template("ISC", "notice", "under the ISC License"),
    Template(
        "ISC",
        "grant",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    Template("MPL-2.0", "notice", "Mozilla Public License Version 2"),
    Template(
        "MPL-2.0",
        "header",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    ),
    Template(
        "Unlicense",
        "grant",
        "This is free and unencumbered software released into the public domain",
    ),
    Template("CC0-1.0", "notice", "CC0 1.0"),
)

TEMPLATES: tuple[Template, ...] = (
    *_BASE_TEMPLATES,
    *(
        Template(key, "notice", "GNU {}, version {}".format(*name))
        for key, name in _GNU.items()
    ),
    *(Template(key, "header", _GNU_HEADER.format(*name)) for key, name in _GNU.items()),
    *(
        Template(f"CC-{key}-4.0", "notice", f"CC {key} 4.0")
        for key in _CREATIVE_COMMONS
    ),
    *(
        Template(f"CC-{key}-4.0", "title", f"Creative Commons {name} 4.0")
        for key, name in _CREATIVE_COMMONS.items()
    ),
)
