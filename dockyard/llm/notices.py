"""What licences look like in files: names, SPDX identifiers, source headers and full texts."""

from __future__ import annotations

from functools import cache
from importlib.resources import files

#: Usual names by SPDX identifier.
NAMES: dict[str, list[str]] = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License", "Apache-2.0"],
    "MIT": ["MIT License"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL version 2", "GNU GPL v2", "GPL v2", "GPLv2", "GPL-2.0"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL version 3", "GNU GPL v3", "GPL v3", "GPLv3", "GPL-3.0"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU LGPL version 2.1", "LGPL v2.1", "LGPLv2.1", "LGPL-2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL version 3", "LGPL v3", "LGPLv3", "LGPL-3.0"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL version 3", "AGPL v3", "AGPLv3", "AGPL-3.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "Modified BSD License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
}
WORDINGS = [
    "{}", "Licensed under the {}.", "Released under the {}.", "Distributed under the terms of the {}.", "Available under the {}.",
    "This work is licensed under the {}.", "This program is licensed under the {}.", "This project is licensed under the {} - see the LICENSE file for details.",
]
GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the"
    " Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
GNU_ONLY = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} version {}"
    " as published by the Free Software Foundation."
)
GNU_NAMES = {
    "GPL-2.0": ("General Public License", "2"), "GPL-3.0": ("General Public License", "3"), "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"), "AGPL-3.0": ("Affero General Public License", "3"),
}
#: Paragraphs of source headers, and openings of licence files.
PARAGRAPHS: dict[str, list[str]] = {
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'
        " You may obtain a copy of the License at",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ],
    "MIT": [
        "Licensed under MIT.",
        "Released under MIT.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"),'
        " to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute,"
        " sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "GPL-2.0": ["GNU GENERAL PUBLIC LICENSE Version 2, June 1991"],
    "GPL-3.0": ["GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "LGPL-2.1": ["GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"],
    "LGPL-3.0": ["GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "AGPL-3.0": ["GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file,"
        " You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0."],
}
#: An opening that several licences share; it counts where nothing else is found.
SHARED: dict[str, list[str]] = {
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"]
}


@cache
def standard_notices() -> tuple[tuple[str, str, bool], ...]:
    """Licence, text, and whether other licences share the text."""
    found = {(licence, wording.format(name), False) for licence, names in NAMES.items() for name in names for wording in WORDINGS}
    for licence in NAMES:
        kinds = ("", "-only", "-or-later") if licence in GNU_NAMES else ("",)
        found |= {(licence, f"SPDX-License-Identifier: {licence}{kind}", False) for kind in kinds}
    for licence, (name, version) in GNU_NAMES.items():
        found |= {(licence, GNU_HEADER.format(name, version), False), (licence, GNU_ONLY.format(name, version), False)}
    found |= {(licence, text, False) for licence, several in PARAGRAPHS.items() for text in several}
    found |= {(licence, text, True) for licence, several in SHARED.items() for text in several}
    for file in (files("dockyard.llm") / "licence_texts").iterdir():
        found.add((file.name.removesuffix(".txt"), file.read_text("utf-8"), False))
    return tuple(sorted(found))
