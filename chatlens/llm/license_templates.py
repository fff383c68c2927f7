"""Wordings of common licence notices that documents are compared with, and the words that name a licence."""

import re

MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""

BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

APACHE_TEXT = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""

GPL_TEXT = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
later version."""

MPL_TEXT = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

#: Template name, licence it stands for, and wording. Short statements have templates of their own.
#: Wordings that several licences or versions share have no licence here: the notice's own words name it.
TEMPLATES = (
    ("mit-text", "MIT", MIT_TEXT),
    ("released-statement", None, "Released under the MIT License."),
    ("bsd-text", "BSD", BSD_TEXT),
    ("isc-text", "ISC", ISC_TEXT),
    ("apache-text", None, APACHE_TEXT),
    ("apache-statement", None, "Licensed under the Apache License, Version 2.0."),
    ("apache-short-statement", None, "Licensed under the Apache License"),
    ("gnu-text", None, GPL_TEXT),
    ("gnu-statement", None, "This work is licensed under the GNU General Public License, version 3."),
    ("mpl-text", None, MPL_TEXT),
    ("cc-by-statement", None, "Licensed under CC BY 4.0."),
    ("cc-by-short-statement", None, "Licensed under CC BY"),
    ("cc-by-sa-statement", None, "Licensed under CC BY-SA 4.0."),
    ("cc-by-nc-statement", None, "Licensed under CC BY-NC 4.0."),
    ("all-rights-reserved", "proprietary", "All rights reserved."),
)

_GAP, _VERSION = r"[^a-z0-9]+", r"\bv(?:ersion)?[^a-z0-9]*([0-9]+(?:\.[0-9]+)?)"
_GNU = rf"{_GAP}general{_GAP}public{_GAP}licen[cs]e"
#: Licence, the words that name it, and the words that give its version, which may stand further on.
NAMES = (
    ("LGPL", rf"gnu{_GAP}(?:lesser|library){_GNU}", _VERSION),
    ("AGPL", rf"gnu{_GAP}affero{_GNU}", _VERSION),
    ("GPL", rf"gnu{_GNU}", _VERSION),
    ("MPL", rf"mozilla{_GAP}public{_GAP}licen[cs]e", _VERSION),
    ("Apache", rf"apache{_GAP}(?:software{_GAP})?licen[cs]e", rf"{_VERSION}|\A{_GAP}([0-9]\.[0-9])"),
    *((f"CC-BY{''.join(f'-{p.upper()}' for p in parts)}", rf"\bcc{_GAP}by{''.join(_GAP + p for p in parts)}\b(?!{_GAP}(?:sa|nc|nd)\b)", r"\A[^a-z0-9]*v?([0-9]\.[0-9])")
      for parts in ((), ("sa",), ("nd",), ("nc",), ("nc", "sa"), ("nc", "nd"))),
    *((name, rf"\b{name.lower()}{_GAP}licen[cs]e", None) for name in ("MIT", "BSD", "ISC")),
)


def named_license(notice: str) -> tuple[str, int] | None:
    """The licence that a notice names first, with its version if it gives one, and where the name or version ends."""
    notice = notice.lower()
    found = [(m.start(), name, m.end(), version) for name, words, version in NAMES if (m := re.search(words, notice))]
    if not found:
        return None
    _, name, end, version = min(found, key=lambda f: f[0])
    given = re.search(version, notice[end:]) if version else None
    if not given:
        return name, end
    number = next(g for g in given.groups() if g)
    return f"{name}-{number if '.' in number else number + '.0'}", end + given.end()
