"""Reference data for the licence classifier: templates, keywords and hard negatives."""

from collections.abc import Sequence
from typing import NamedTuple


class LicenseFamily(NamedTuple):
    """A licence family's ``templates``, and the lowercase unigrams and bigrams that distinguish it from similar ones.

    A matching paragraph contains at least one required keyword (``marks``) and no excluded keyword (``vetoes``).
    """

    marks: Sequence[str]
    templates: Sequence[str]
    vetoes: Sequence[str] = ()


def _gnu_templates(
    name: str, abbreviation: str, work_type: str = "program"
) -> tuple[str, ...]:
    """Build the title, notice and clause templates shared by the GNU licences."""
    return (
        f"GNU {name} Public License, Version 3",
        f"Licensed under the GNU {name} Public License, version 2.",
        f"Released under the GNU {abbreviation}, version 2 or later.",
        f"Distributed under the terms of the {abbreviation} license.",
        f"SPDX-License-Identifier: {abbreviation}-3.0",
        f"This {work_type} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
        "Public License as published by the Free Software Foundation",
        f"You should have received a copy of the GNU {name} Public License along with this {work_type}.",
        f"See the GNU {name} Public License for more details.",
        f"The Free Software Foundation may publish revised and/or new versions of the GNU {name} Public License from "
        "time to time.",
    )


def _creative_commons_templates(
    codes: Sequence[str], names: Sequence[str]
) -> tuple[str, ...]:
    """Build the notice templates shared by the Creative Commons licences."""
    return (
        *(f"Licensed under CC {code} 4.0." for code in codes),
        *(f"SPDX-License-Identifier: CC-{code}-3.0" for code in codes),
        *(f"https://creativecommons.org/licenses/{code}/4.0/" for code in codes),
        *(
            f"This work is licensed under a Creative Commons {name} 4.0 International License."
            for name in names
        ),
        *(
            f"Available under the Creative Commons {name} 3.0 Unported License."
            for name in names
        ),
    )


# Spelling variants of the three Creative Commons restrictions.
_SHARE_ALIKE = ("by sa", "sharealike", "share alike")
_NON_COMMERCIAL = ("by nc", "noncommercial", "non commercial")
_NO_DERIVATIVES = (
    "by nd",
    "noderivs",
    "noderivatives",
    "no derivs",
    "no derivatives",
    "no derivative",
)

# Standard notices, titles and key sentences of each licence family, taken from the licence texts and common usage.
LICENSE_FAMILIES = {
    "mit": LicenseFamily(
        (
            "mit license",
            "identifier mit",
            "under mit",
            "to deal",
            "substantial portions",
        ),
        (
            "The MIT License",
            "Released under the MIT License.",
            "This project is licensed under the terms of the MIT license.",
            "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction',
            "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software.",
        ),
    ),
    "apache": LicenseFamily(
        ("apache",),
        (
            "Apache License, Version 2.0, January 2004",
            "Licensed under the Apache License, Version 2.0.",
            "Released under the Apache 2.0 license.",
            "SPDX-License-Identifier: Apache-2.0",
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
            "To apply the Apache License to your work, attach the following boilerplate notice",
        ),
    ),
    "bsd": LicenseFamily(
        ("bsd", "binary forms", "redistributions in"),
        (
            "Licensed under the BSD 3-Clause License.",
            "Distributed under the 2-clause BSD license.",
            "Use of this source code is governed by a BSD-style license.",
            "SPDX-License-Identifier: BSD-3-Clause",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met",
            "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
            "following disclaimer",
        ),
    ),
    "gpl": LicenseFamily(
        ("gnu general", "gpl"),
        _gnu_templates("General", "GPL"),
        ("lesser general", "library general", "affero"),
    ),
    "lgpl": LicenseFamily(
        ("lesser general", "library general", "lgpl"),
        tuple(
            dict.fromkeys(
                _gnu_templates("Lesser General", "LGPL", "library")
                + _gnu_templates("Library General", "LGPL", "library")
            )
        ),
    ),
    "agpl": LicenseFamily(("affero", "agpl"), _gnu_templates("Affero General", "AGPL")),
    "mpl": LicenseFamily(
        ("mozilla public", "mpl"),
        (
            "Mozilla Public License Version 1.1",
            "Licensed under the Mozilla Public License, version 2.0.",
            "SPDX-License-Identifier: MPL-2.0",
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "The contents of this file are subject to the Mozilla Public License",
        ),
    ),
    "cc-by": LicenseFamily(
        ("cc by", "licenses by", "commons attribution"),
        _creative_commons_templates(["BY"], ["Attribution"]),
        _SHARE_ALIKE + _NON_COMMERCIAL + _NO_DERIVATIVES,
    ),
    "cc-by-sa": LicenseFamily(
        _SHARE_ALIKE,
        _creative_commons_templates(
            ["BY-SA"], ["Attribution-ShareAlike", "Attribution-Share Alike"]
        ),
        _NON_COMMERCIAL,
    ),
    "cc-by-nc": LicenseFamily(
        _NON_COMMERCIAL,
        _creative_commons_templates(
            ["BY-NC", "BY-NC-SA", "BY-NC-ND"],
            [
                f"Attribution-{suffix}"
                for suffix in (
                    "Non Commercial",
                    "NonCommercial-ShareAlike",
                    "NonCommercial-NoDerivs",
                )
            ],
        ),
    ),
    "cc-by-nd": LicenseFamily(
        _NO_DERIVATIVES,
        _creative_commons_templates(
            ["BY-ND"],
            [
                "Attribution-NoDerivatives",
                "Attribution-NoDerivs",
                "Attribution-No Derivative Works",
            ],
        ),
        _NON_COMMERCIAL,
    ),
    "public-domain": LicenseFamily(
        ("public domain", "cc0", "publicdomain", "affirmer"),
        (
            "CC0 1.0 Universal",
            "This work is dedicated to the public domain.",
            "This file has been placed in the public domain by its author.",
            "This work is marked with CC0 1.0.",
            "SPDX-License-Identifier: CC0-1.0",
            "https://creativecommons.org/publicdomain/zero/1.0/",
            "This is free and unencumbered software released into the public domain.",
            "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and "
            "surrenders all of Affirmer's Copyright and Related Rights",
        ),
    ),
    "proprietary": LicenseFamily(
        ("rights reserved", "no part", "strictly prohibited"),
        (
            "All rights reserved.",
            "Copyright (c) The authors. All rights reserved.",
            "No part of this publication may be reproduced without prior written permission.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        ),
    ),
}

HARD_NEGATIVES = (
    # Synthetic sentences that share vocabulary with the notices but grant no licence.
    "She renewed her driving license at the public office last week.",
    "The bar is licensed to sell wine under the terms of its permit.",
    "The prisoner was released under the supervision of the court.",
    "He studied at MIT and now teaches software design.",
    "Wir fahren mit dem Zug und mit der Familie an die See.",
    "The Apache helicopter landed near the river at dawn.",
    "Version 2.0 of the program is available, and version 3 follows later.",
    "The museum is open to the general public free of charge.",
    "All seats are reserved, and all guests have the same rights.",
    "The House of Commons praised the creative work of the foundation.",
    "The domain was registered by a public library.",
    "Mozilla released version 4.0 of its browser.",
    "Send a copy by mail and cc the project office.",
    "See the license file for the terms of use.",
    # Notices for licences outside the families above.
    "This work is licensed under the Example Community License, version 1.",
    "Licensed under the Artistic License 2.0.",
    "Released under the Eclipse Public License, version 2.0.",
    "Distributed under the Boost Software License, Version 1.0.",
    "SPDX-License-Identifier: Zlib",
    "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
    "Documentation License, Version 1.3 or any later version published by the Free Software Foundation",
    # Clauses in which one licence references another without granting it.
    "It complements the GNU General Public License, which is a copyleft license designed for free software.",
    "we recommend releasing these examples in parallel under your choice of free software license, such as the GNU "
    "General Public License",
    '"CC-BY-SA" means the Creative Commons Attribution-Share Alike 3.0 license published by Creative Commons',
    "Use with the GNU Affero General Public License.",
    "you have permission to link or combine any covered work with a work licensed under version 3 of the GNU",
    "use the GNU Lesser General Public License instead of this License.",
    "Some other Free Software Foundation software is covered by the GNU Lesser General Public License instead.",
)
