"""Templates for license detection: license names, headings, standard notices and main clauses."""

import re
from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple


class Template(NamedTuple):
    """Reference text for the license ``label``. Every key phrase must appear both in ``text`` and in a match.

    Without key phrases, the whole text must match word for word. ``relevance`` is how strongly a full match
    indicates that the document is under the license.
    """

    label: str
    text: str
    key_phrases: Sequence[str] = ()
    relevance: float = 1.0


def read_templates(directory: str) -> list[Template]:
    """Load a template from each UTF-8 ``<label>.txt`` file in a driver-local directory, sorted by filename.

    Key phrases are marked ``{{like this}}``. Raises ``FileNotFoundError`` if the directory has no such files.
    """
    texts = {
        path.stem: path.read_text("utf-8-sig")
        for path in sorted(Path(directory).glob("*.txt"))
    }
    if not texts:
        raise FileNotFoundError(f"{directory} holds no .txt templates")
    return [
        Template(label, text, tuple(re.findall(r"(?s)\{\{(.*?)\}\}", text)))
        for label, text in texts.items()
    ]


# A mention of a license name is weaker evidence than an explicit grant.
_NAMED, _GRANTED = 0.5, 0.9

FAMILY_NAMES = (
    Template("mit", "MIT License", relevance=_NAMED),
    Template("apache", "Apache License", relevance=_NAMED),
    Template("gpl", "General Public License", relevance=_NAMED),
)

_OTHER_NAMES = {
    "agpl": "Affero General Public License",
    "all-rights-reserved": "All rights reserved",
    "apache-2.0": "Apache 2.0 License",
    "artistic-2.0": "Artistic License 2.0",
    "bsd": "BSD License",
    "bsl-1.0": "Boost Software License",
    "cc0-1.0": "CC0 1.0",
    "cddl": "Common Development and Distribution License",
    "epl": "Eclipse Public License",
    "eupl": "European Union Public Licence",
    "gfdl": "GNU Free Documentation License",
    "isc": "ISC License",
    "lgpl": "Lesser General Public License",
    "mpl": "Mozilla Public License",
    "odbl": "Open Database License",
    "ofl": "SIL Open Font License",
}

_GRANTS = {
    "apache-2.0": "under the Apache License, Version 2.0",
    "gpl-2.0": "under the GNU General Public License, version 2",
    "gpl-3.0": "under the GNU General Public License, version 3",
    "mit": "under the MIT License",
}

# Headings of full license texts, many of which contain no standard notice and also mention other licenses.
_HEADINGS = {
    "agpl-3.0": "GNU Affero General Public License, Version 3, 19 November 2007",
    "apache-2.0": "Apache License, Version 2.0, January 2004",
    "bsl-1.0": "Boost Software License, Version 1.0, August 17th, 2003",
    "cc0-1.0": "Creative Commons Legal Code, CC0 1.0 Universal",
    "gfdl-1.2": "GNU Free Documentation License, Version 1.2, November 2002",
    "gfdl-1.3": "GNU Free Documentation License, Version 1.3, 3 November 2008",
    "gpl-1.0": "GNU General Public License, Version 1, February 1989",
    "gpl-2.0": "GNU General Public License, Version 2, June 1991",
    "gpl-3.0": "GNU General Public License, Version 3, 29 June 2007",
    "lgpl-2.0": "GNU Library General Public License, Version 2, June 1991",
    "lgpl-2.1": "GNU Lesser General Public License, Version 2.1, February 1999",
    "lgpl-3.0": "GNU Lesser General Public License, Version 3, 29 June 2007",
    "mpl-1.1": "Mozilla Public License, Version 1.1. 1. Definitions",
    "mpl-2.0": "Mozilla Public License, Version 2.0. 1. Definitions",
    "psf-2.0": "Python Software Foundation License, Version 2. 1. This License Agreement",
}

# Creative Commons license codes, full names and versions.
_CREATIVE_COMMONS_VARIANTS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = ("2.0", "3.0", "4.0")

_SPDX_IDS = "AGPL-3.0 Apache-2.0 BSD-2-Clause BSD-3-Clause GPL-2.0 GPL-3.0 ISC LGPL-2.1 LGPL-3.0 MIT MPL-2.0".split()

# GNU licenses that share the same notice, as label -> (name prefix before "General", version).
_GNU_LICENSES = {
    "agpl-3.0": ("GNU Affero", "3"),
    "gpl-1.0": ("GNU", "1"),
    "gpl-2.0": ("GNU", "2"),
    "gpl-3.0": ("GNU", "3"),
    "lgpl-2.0": ("GNU Library", "2"),
    "lgpl-2.1": ("GNU Lesser", "2.1"),
    "lgpl-3.0": ("GNU Lesser", "3"),
}

_NOTICES = (
    Template(
        "0bsd",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        'hereby granted. The software is provided "as is"',
        ("with or without fee is hereby granted. The software is provided",),
    ),
    Template(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        ("Apache License, Version 2.0", "except in compliance with"),
    ),
    Template(
        "artistic-1.0",
        "The intent of this document is to state the conditions under which a Package may be copied, such that the "
        "Copyright Holder maintains some semblance of artistic control over the development of the package",
        ("a Package may be copied", "semblance of artistic control"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the "
        "above copyright notice",
        (
            "Redistribution and use in source and binary forms",
            "must retain",
            "must reproduce",
        ),
    ),
    Template(
        "bsd-3-clause",
        "in the documentation and/or other materials provided with the distribution. Neither the name of the copyright "
        "holder nor the names of its contributors may be used to endorse or promote products derived from this "
        "software without specific prior written permission",
        (
            "other materials provided",
            "endorse or promote products",
            "prior written permission",
        ),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        ("with or without fee is hereby granted", "appear in all copies"),
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so",
        (
            "hereby granted, free of charge",
            "without restriction",
            "sublicense, and/or sell",
        ),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
        ("subject to the terms", "Mozilla Public License, v. 2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software",
        ("free and unencumbered software", "public domain"),
    ),
    Template(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
        "to alter it and redistribute it freely, subject to the following restrictions: The origin of this software "
        "must not be misrepresented",
        ("alter it and redistribute it freely", "must not be misrepresented"),
    ),
    *(
        Template(
            f"{label}-only",
            f"is free software; you can redistribute it and/or modify it under the terms of the {prefix} General Public "
            f"License version {version} as published by the Free Software Foundation",
            (f"{prefix} General Public License version {version} as published",),
        )
        for label, (prefix, version) in _GNU_LICENSES.items()
    ),
    *(
        Template(
            label,
            f"is free software: you can redistribute it and/or modify it under the terms of the {prefix} General Public "
            f"License as published by the Free Software Foundation, either version {version} of the License, or (at "
            "your option) any later version",
            (f"{prefix} General Public License", f"version {version} of the License"),
        )
        for label, (prefix, version) in _GNU_LICENSES.items()
    ),
)

TEMPLATES = (
    *FAMILY_NAMES,
    *(Template(label, name, relevance=_NAMED) for label, name in _OTHER_NAMES.items()),
    *(Template(label, grant, relevance=_GRANTED) for label, grant in _GRANTS.items()),
    *(
        Template(label, heading, relevance=_GRANTED)
        for label, heading in _HEADINGS.items()
    ),
    *(
        Template(
            f"cc-{code.lower()}-{version}", f"{name} {version}", relevance=_GRANTED
        )
        for code, full_name in _CREATIVE_COMMONS_VARIANTS.items()
        for name in (f"CC {code}", f"Creative Commons {full_name}")
        for version in _CREATIVE_COMMONS_VERSIONS
    ),
    *(Template(name.lower(), f"SPDX-License-Identifier: {name}") for name in _SPDX_IDS),
    *_NOTICES,
)
