"""Standard license notice templates, labelled with their SPDX identifiers."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice template and the ``key_words`` that distinguish it from similar ones.

    ``key_words`` is a comma-separated list of phrases. A match must contain each one contiguously.
    """

    license: str
    text: str
    key_words: str = ""


MIT_TERMS = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software."""
ISC_TERMS = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without
    fee is hereby granted, provided that the above copyright notice and this permission notice
    appear in all copies."""
BSD_TERMS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain
    the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
BSD_THIRD_CLAUSE = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission."""
APACHE_HEADER = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
    in compliance with the License. You may obtain a copy of the License at"""
MOZILLA_HEADER = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
    of the MPL was not distributed with this file, You can obtain one at"""
MOZILLA_1_1_HEADER = """
    The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License");
    you may not use this file except in compliance with the License."""
LGPL_PREAMBLE = """
    This version of the GNU Lesser General Public License incorporates the terms and conditions of
    version 3 of the GNU General Public License, supplemented by the additional permissions"""
GNU_HEADER = """
    is free software: you can redistribute it and/or modify it under the terms of the {name} as
    published by the Free Software Foundation, either version {version} of the License"""
GFDL_HEADER = """
    Permission is granted to copy, distribute and/or modify this document under the terms of the GNU
    Free Documentation License, Version {version}"""
ARTISTIC_PREAMBLE = """
    The intent of this document is to state the conditions under which a Package may be copied, such
    that the Copyright Holder maintains some semblance of artistic control over the development of
    the package"""
UNLICENSE_TERMS = (
    "This is free and unencumbered software released into the public domain."
)

GNU_LICENSES = {
    "GPL-1.0": ("GNU General Public License", "1"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_TEXT_TEMPLATES = (
    LicenseTemplate("MIT", MIT_TERMS, "sublicense"),
    LicenseTemplate("MIT", "Released under the MIT License", "MIT License"),
    LicenseTemplate("MIT", "Licensed under the MIT License", "MIT License"),
    LicenseTemplate("ISC", ISC_TERMS, "fee"),
    LicenseTemplate("BSD-2-Clause", BSD_TERMS, "binary"),
    LicenseTemplate("BSD-3-Clause", BSD_TERMS + BSD_THIRD_CLAUSE, "binary, endorse"),
    LicenseTemplate("Apache-2.0", APACHE_HEADER, "Apache License, 2.0"),
    LicenseTemplate(
        "Apache-2.0", "Licensed under the Apache License, Version 2.0", "Apache, 2.0"
    ),
    LicenseTemplate("MPL-2.0", MOZILLA_HEADER, "Mozilla Public License, 2.0"),
    LicenseTemplate("MPL-1.1", MOZILLA_1_1_HEADER, "Mozilla Public License, 1.1"),
    LicenseTemplate(
        "LGPL-3.0", LGPL_PREAMBLE, "GNU Lesser General Public License, version 3"
    ),
    LicenseTemplate("Artistic-1.0", ARTISTIC_PREAMBLE, "artistic control"),
    LicenseTemplate("Unlicense", UNLICENSE_TERMS, "unencumbered"),
    LicenseTemplate("CC0-1.0", "CC0 1.0 Universal", "CC0"),
    LicenseTemplate("LicenseRef-all-rights-reserved", "All rights reserved"),
    *(
        LicenseTemplate(
            spdx_id,
            header.format(name=name, version=version),
            f"under, {name}, {version}",
        )
        for spdx_id, (name, version) in GNU_LICENSES.items()
        for header in (GNU_HEADER, "Licensed under the {name}, version {version}")
    ),
    *(
        LicenseTemplate(
            f"GFDL-{version}", GFDL_HEADER.format(version=version), f"GNU, {version}"
        )
        for version in ("1.1", "1.2", "1.3")
    ),
    *(
        LicenseTemplate(f"CC-{code}-{version}", name, name)
        for code, terms in CREATIVE_COMMONS.items()
        for version in ("2.0", "2.5", "3.0", "4.0")
        for name in (f"CC {code} {version}", f"Creative Commons {terms} {version}")
    ),
)
_SPDX_TAGS = {
    template.license: f"SPDX-License-Identifier: {template.license}"
    for template in _TEXT_TEMPLATES
}
TEMPLATES = (
    *_TEXT_TEMPLATES,
    *(LicenseTemplate(spdx_id, tag, tag) for spdx_id, tag in _SPDX_TAGS.items()),
)
