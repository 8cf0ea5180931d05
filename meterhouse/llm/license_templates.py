"""Standard text templates for common public licenses, as (SPDX identifier, text) pairs."""

# License names as they appear after the word "under" in a one-line grant.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0"],
    "EPL-2.0": ["the Eclipse Public License, Version 2.0"],
    "CC0-1.0": ["CC0 1.0"],
    "Unlicense": ["the Unlicense"],
}

# GNU licenses as (short name, full name, version).
_GNU = [
    ("GPL", "General Public License", "2"),
    ("GPL", "General Public License", "3"),
    ("LGPL", "Lesser General Public License", "2.1"),
    ("LGPL", "Lesser General Public License", "3"),
    ("AGPL", "Affero General Public License", "3"),
]

# Creative Commons licenses, mapping short name to full name.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

# The grant notices that these licenses ask authors to include in a work.
_NOTICES = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License.""",
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": f"""{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of
its contributors may be used to endorse or promote products derived from this software without
specific prior written permission.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}


def build_standard_templates() -> list[tuple[str, str]]:
    """Build one-line grant, notice and SPDX tag templates. Multi-license tags match the first listed."""
    templates = [
        (spdx_id, f"under {name}")
        for spdx_id, names in _LICENSE_NAMES.items()
        for name in names
    ]
    for short, full, version in _GNU:
        spdx_id = f"{short}-{float(version)}"
        templates += [
            (spdx_id, f"under the GNU {full}, version {version}"),
            (spdx_id, f"under the {short}, version {version}"),
            (
                f"{spdx_id}-or-later",
                f"""you can redistribute it and/or modify it under the terms of the GNU {full} as
                published by the Free Software Foundation, either version {version} of the License,
                or (at your option) any later version.""",
            ),
        ]
    for short, full in _CREATIVE_COMMONS.items():
        for version in ("3.0", "4.0"):
            templates += [
                (f"CC-{short}-{version}", f"under CC {short} {version}"),
                (f"CC-{short}-{version}", f"under a Creative Commons {full} {version}"),
            ]
    templates += _NOTICES.items()
    spdx_ids = sorted(
        {spdx_id for spdx_id, _ in templates if not spdx_id.startswith("LicenseRef")}
    )
    return templates + [
        (spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in spdx_ids
    ]
