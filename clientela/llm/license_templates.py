"""Default license notice and license text templates for the scanner."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Text that identifies a ``license``. A match must contain every word in ``required``."""

    license: str
    text: str
    required: str = ""


# SPDX identifiers mapped to the license names commonly used in notices.
_LICENSE_NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"],
    "CC-BY-NC-ND-4.0": [
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
    ],
    "CC-BY-NC-SA-4.0": [
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
    ],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GPL-2.0": ["GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License, version 3"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
}
# Phrases that precede the license name in a one-line notice.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Licensed under the",
    "Released under",
    "Released under the",
    "Distributed under the terms of the",
    "This work is licensed under the",
)
# The tag that declares a source file's SPDX license identifier.
_SPDX_TAG_FORMAT = "SPDX-License-Identifier: {}"
# Words in a license name that a notice may omit.
_OPTIONAL_WORDS = ("license", "version")

# The grants and conditions that source files quote, in the licenses' published wording.
_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""
_MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software."""
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies."""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""
_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{kind} Public License as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""
_GNU_LICENSES = {
    "AGPL-3.0": ("Affero General", 3),
    "GPL-2.0": ("General", 2),
    "GPL-3.0": ("General", 3),
    "LGPL-2.1": ("Lesser General", 2.1),
    "LGPL-3.0": ("Lesser General", 3),
}


def _get_required_words(name: str) -> str:
    return " ".join(
        word for word in name.split() if word.lower().rstrip(",") not in _OPTIONAL_WORDS
    )


TEMPLATES = (
    *(
        LicenseTemplate(license_id, f"{prefix} {name}", _get_required_words(name))
        for license_id, names in _LICENSE_NAMES.items()
        for name in names
        for prefix in _NOTICE_PREFIXES
    ),
    *(
        LicenseTemplate(
            license_id,
            _GNU_HEADER.format(kind=kind, version=version),
            f"{kind} {version}",
        )
        for license_id, (kind, version) in _GNU_LICENSES.items()
    ),
    *(
        LicenseTemplate(
            license_id, _SPDX_TAG_FORMAT.format(license_id), f"SPDX {license_id}"
        )
        for license_id in _LICENSE_NAMES
    ),
    LicenseTemplate("Apache-2.0", _APACHE_HEADER, "Apache"),
    LicenseTemplate("BSD-2-Clause", _BSD_CONDITIONS),
    LicenseTemplate("BSD-3-Clause", _BSD_CONDITIONS + _BSD_ENDORSEMENT, "endorse"),
    LicenseTemplate("ISC", _ISC_GRANT),
    LicenseTemplate("MIT", _MIT_GRANT),
    LicenseTemplate("All-Rights-Reserved", "All rights reserved"),
)
