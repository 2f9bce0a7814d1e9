"""Default templates for licence scanning, built from public licence texts and notices."""

from __future__ import annotations

from dataclasses import dataclass

RESERVED = "reserved"


@dataclass(frozen=True)
class Template:
    """One text variant of a licence. `family` is its category, such as permissive or copyleft."""

    license: str
    family: str
    text: str


# Common notice phrases, with a placeholder for the licence name.
_NOTICE_PHRASES = (
    "licensed under {}",
    "licensed under the {}",
    "released under {}",
    "released under the {}",
    "distributed under the {}",
    "available under the {}",
    "under the terms of the {}",
)

# Each licence's SPDX identifier, family and the names used for it in notices.
_LICENSE_NAMES = (
    ("MIT", "permissive", "MIT License"),
    ("ISC", "permissive", "ISC License"),
    ("BSD-2-Clause", "permissive", "BSD 2-Clause License", "Simplified BSD License"),
    ("BSD-3-Clause", "permissive", "BSD 3-Clause License", "New BSD License"),
    (
        "Apache-2.0",
        "permissive",
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0",
    ),
    ("CC-BY-4.0", "permissive", "CC BY 4.0", "Creative Commons Attribution 4.0"),
    ("CC0-1.0", "public_domain", "CC0 1.0", "Creative Commons Zero"),
    ("Unlicense", "public_domain", "Unlicense"),
    (
        "MPL-2.0",
        "copyleft",
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License 2.0",
    ),
    (
        "GPL-2.0",
        "copyleft",
        "GNU General Public License, version 2",
        "GNU GPL v2",
        "GPLv2",
    ),
    (
        "GPL-3.0",
        "copyleft",
        "GNU General Public License, version 3",
        "GNU GPL v3",
        "GPLv3",
    ),
    ("LGPL-3.0", "copyleft", "GNU Lesser General Public License, version 3", "LGPLv3"),
    ("AGPL-3.0", "copyleft", "GNU Affero General Public License, version 3", "AGPLv3"),
    (
        "CC-BY-SA-4.0",
        "copyleft",
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0",
    ),
    (
        "CC-BY-NC-4.0",
        "restricted",
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0",
    ),
    (
        "CC-BY-ND-4.0",
        "restricted",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0",
    ),
    (
        "CC-BY-NC-SA-4.0",
        "restricted",
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
    ),
    (
        "CC-BY-NC-ND-4.0",
        "restricted",
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
    ),
)

# Grant clauses and standard file headers, quoted from the published licences.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License."""
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public
License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later
version."""
_LICENSE_TEXTS = {
    "MIT": _MIT,
    "ISC": _ISC,
    "BSD-2-Clause": _BSD,
    "BSD-3-Clause": f"{_BSD} {_BSD_THIRD_CLAUSE}",
    "Apache-2.0": _APACHE,
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "GPL-2.0": _GNU.format("General", 2),
    "GPL-3.0": _GNU.format("General", 3),
    "LGPL-3.0": _GNU.format("Lesser General", 3),
    "AGPL-3.0": _GNU.format("Affero General", 3),
}


def standard_templates() -> list[Template]:
    """Build templates for each licence's text, its SPDX tag, and every combination of notice phrase and name."""
    templates = [Template("All-Rights-Reserved", RESERVED, "All rights reserved.")]
    for spdx_id, family, *names in _LICENSE_NAMES:
        notices = [phrase.format(name) for name in names for phrase in _NOTICE_PHRASES]
        texts = [
            _LICENSE_TEXTS.get(spdx_id),
            f"SPDX-License-Identifier: {spdx_id}",
            *notices,
        ]
        templates += [Template(spdx_id, family, text) for text in texts if text]
    return templates
