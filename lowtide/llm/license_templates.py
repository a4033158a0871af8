"""Templates for common licenses in SPDX license list markup. The wording is taken from the licenses themselves.

There are four kinds: ``name`` matches a mention of a license, ``notice`` a statement that a work is released under it,
``header`` the full per-file notice that a long license prescribes, and ``terms`` the full text of a short license.
Custom templates in the same markup can be passed to ``scan_licenses``.
"""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    label: str
    kind: str
    markup: str


def _optional(markup: str) -> str:
    return f"<<beginOptional>>{markup}<<endOptional>>"


def _one_of(*alternatives: str) -> str:
    pattern = "|".join(alternatives)
    return f'<<var;name="wording";original="{alternatives[0]}";match="{pattern}">>'


def _wildcard(name: str) -> str:
    """Build a bounded wildcard that fits a long list of copyright holders but not the rest of a document."""
    return f'<<var;name="{name}";original="{name}";match=".{{1,1000}}">>'


_LICENSED_UNDER = f"""{_one_of("licensed", "released", "distributed", "published", "available")} under
    {_optional("the terms of")} {_optional(_one_of("the", "a", "an"))}"""
_LICENSE = _one_of("License", "Licence")
_SOFTWARE = _one_of("Software", "Materials", "Work")

_BSD_CLAUSES = f"""Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: {_optional("1.")} Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer. {_optional("2.")} Redistributions in
    binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
    documentation and/or other materials provided with the distribution."""
_BSD_DISCLAIMER = f"""THIS SOFTWARE IS PROVIDED BY {_wildcard("holder")} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
    INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
    DISCLAIMED. IN NO EVENT SHALL {_wildcard("holder")} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
    EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
    LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
    CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
    SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# Supported GNU license versions and Creative Commons license variants.
_GNU_LICENSES = (
    ("gpl", "General Public", "2"),
    ("gpl", "General Public", "3"),
    ("lgpl", "Lesser General Public", "2.1"),
    ("lgpl", "Lesser General Public", "3"),
    ("agpl", "Affero General Public", "3"),
)
_CREATIVE_COMMONS_LICENSES = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}


def _build_gnu_templates(
    short_name: str, name: str, version: str
) -> list[LicenseTemplate]:
    label = f"{short_name}-{float(version)}"
    title = _one_of(f"GNU {name} License", f"GNU {short_name}", short_name)
    grant = f"""is free software: you can redistribute it and/or modify it under the terms of the GNU {name} License
        as published by the Free Software Foundation, {_optional("either")} version {version}"""
    short_notice = f"{_LICENSED_UNDER} {title} {_one_of(f'version {version}', f'v{version}', version)}"
    header = f"""{grant} {_optional("of the License")} {_optional("or (at your option) any later version")}.
        {_wildcard("work")} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even
        the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} License for more
        details."""
    return [
        *(LicenseTemplate(label, "notice", notice) for notice in (short_notice, grant)),
        LicenseTemplate(label, "header", header),
    ]


def _build_creative_commons_template(
    code: str, name: str, version: str
) -> LicenseTemplate:
    title = _one_of(f"CC {code}", f"Creative Commons {name}")
    return LicenseTemplate(
        f"cc-{code}-{version}", "notice", f"{_LICENSED_UNDER} {title} {version}"
    )


def _build_spdx_tag_templates(labels: list[str]) -> list[LicenseTemplate]:
    """Build ``SPDX-License-Identifier`` templates that match a license alone or as either operand of OR or AND."""
    optional_prefix = _optional(f"{_one_of(*labels)} {_one_of('OR', 'AND')}")
    return [
        LicenseTemplate(
            label, "notice", f"SPDX-License-Identifier: {optional_prefix} {label}"
        )
        for label in labels
    ]


_TEXT_TEMPLATES = (
    LicenseTemplate("gpl", "name", "GNU General Public License"),
    LicenseTemplate("apache", "name", "Apache License"),
    LicenseTemplate("cc-by", "name", "CC BY"),
    LicenseTemplate("mit", "name", "MIT License"),
    LicenseTemplate("all-rights-reserved", "notice", "All rights reserved"),
    LicenseTemplate("mit", "notice", f"{_LICENSED_UNDER} MIT {_LICENSE}"),
    LicenseTemplate(
        "apache-2.0",
        "notice",
        f"{_LICENSED_UNDER} Apache {_optional(_LICENSE)} {_one_of('Version 2.0', 'v2.0', '2.0')}",
    ),
    LicenseTemplate(
        "cc0-1.0",
        "notice",
        f"{_LICENSED_UNDER} {_one_of('CC0', 'Creative Commons Zero')}",
    ),
    *(
        template
        for gnu_license in _GNU_LICENSES
        for template in _build_gnu_templates(*gnu_license)
    ),
    *(
        _build_creative_commons_template(*cc_license, version)
        for cc_license in _CREATIVE_COMMONS_LICENSES.items()
        for version in ("3.0", "4.0")
    ),
    LicenseTemplate(
        "mit",
        "terms",
        f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this {_SOFTWARE}
        {_optional("and associated documentation files")} (the "{_SOFTWARE}"), to deal in the {_SOFTWARE} without
        restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute,
        sublicense, and/or sell copies of the {_SOFTWARE}, and to permit persons to whom the {_SOFTWARE} is furnished to
        do so, subject to the following conditions: The above copyright notice and this permission notice
        {_optional("(including the next paragraph)")} shall be included in all copies or substantial portions of the
        {_SOFTWARE}. THE {_SOFTWARE} IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
        BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
        {_one_of("NONINFRINGEMENT", "NON-INFRINGEMENT")}. IN NO EVENT SHALL {_wildcard("holder")} BE LIABLE FOR ANY
        CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR
        IN CONNECTION WITH THE {_SOFTWARE} OR THE USE OR OTHER DEALINGS IN THE {_SOFTWARE}.""",
    ),
    LicenseTemplate(
        "apache-2.0",
        "header",
        f"""Licensed under the Apache License, Version 2.0 (the "License"); you may not use {_wildcard("work")} except
        in compliance with the License. You may obtain a copy of the License at {_wildcard("address")} Unless required
        by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
        BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
        language governing permissions and limitations under the License.""",
    ),
    LicenseTemplate("bsd-2-clause", "terms", f"{_BSD_CLAUSES} {_BSD_DISCLAIMER}"),
    LicenseTemplate(
        "bsd-3-clause",
        "terms",
        f"""{_BSD_CLAUSES} {_optional("3.")} Neither the name of {_wildcard("holder")} nor the names of its contributors
        may be used to endorse or promote products derived from this software without specific prior written
        permission. {_BSD_DISCLAIMER}""",
    ),
    LicenseTemplate(
        "isc",
        "terms",
        f"""Permission to use, copy, modify, and{_optional("/or")} distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission notice appear in
        all copies. THE SOFTWARE IS PROVIDED "AS IS" AND {_wildcard("holder")} {_one_of("DISCLAIMS", "DISCLAIM")} ALL
        WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO
        EVENT SHALL {_wildcard("holder")} BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
        DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR
        OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    ),
    LicenseTemplate(
        "mpl-2.0",
        "header",
        f"""This Source Code Form is subject to the terms of the Mozilla Public License, {_one_of("v", "version")} 2.0.
        If a copy of the MPL was not distributed with this file, You can obtain one at
        {_one_of("https", "http")}://mozilla.org/MPL/2.0/.""",
    ),
    LicenseTemplate(
        "unlicense",
        "terms",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
        for any purpose, commercial or non-commercial, and by any means. In jurisdictions that recognize copyright laws,
        the author or authors of this software dedicate any and all copyright interest in the software to the public
        domain. We make this dedication for the benefit of the public at large and to the detriment of our heirs and
        successors. We intend this dedication to be an overt act of relinquishment in perpetuity of all present and
        future rights to this software under copyright law. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY
        KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
        PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
        LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
        SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ),
    LicenseTemplate(
        "zlib",
        "terms",
        f"""This software is provided 'as-is', without any express or implied warranty. In no event will
        {_wildcard("holder")} be held liable for any damages arising from the use of this software.
        Permission is granted to anyone to use this software for any purpose, including commercial applications, and
        to alter it and redistribute it freely, subject to the following restrictions: {_optional("1.")} The origin of
        this software must not be misrepresented; you must not claim that you wrote the original software. If you use
        this software in a product, an {_one_of("acknowledgment", "acknowledgement")} in the product documentation would
        be appreciated but is not required. {_optional("2.")} Altered source versions must be plainly marked as such,
        and must not be misrepresented as being the original software. {_optional("3.")} This notice may not be removed
        or altered from any source distribution.""",
    ),
    LicenseTemplate(
        "bsl-1.0", "notice", f"{_LICENSED_UNDER} Boost Software License, Version 1.0"
    ),
)
# All other labels are lowercase SPDX identifiers.
_NON_SPDX_LABELS = {"gpl", "apache", "cc-by", "all-rights-reserved"}

TEMPLATES = (
    *_TEXT_TEMPLATES,
    *_build_spdx_tag_templates(
        sorted({template.label for template in _TEXT_TEMPLATES} - _NON_SPDX_LABELS)
    ),
)
