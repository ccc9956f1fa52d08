"""License notice templates: the names and boilerplate sentences of common license families."""

from typing import NamedTuple


class LicenseFamily(NamedTuple):
    """The `names` a notice may use for a family, and boilerplate `sentences` that identify it."""

    names: tuple[str, ...] = ()
    sentences: tuple[str, ...] = ()


def _gnu_family(title: str, abbrev: str, versions: tuple[str, ...]) -> LicenseFamily:
    versioned_names = (
        name for v in versions for name in (f"{abbrev}-{v}", f"{abbrev}v{v[0]} license")
    )
    return LicenseFamily(
        (f"GNU {title}", f"GNU {abbrev}", f"{abbrev} license", *versioned_names)
    )


def _creative_commons_family(abbrev: str, title: str) -> LicenseFamily:
    names = (
        f"{prefix} {terms}"
        for prefix in ("CC", "Creative Commons")
        for terms in (abbrev, title)
    )
    return LicenseFamily((*names, f"creativecommons.org/licenses/{abbrev}"))


FAMILIES = {
    "MIT": LicenseFamily(
        ("MIT License", "MIT-style license"),
        (
            "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files",
        ),
    ),
    "Apache": LicenseFamily(
        ("Apache License", "Apache Software License", "Apache-2.0"),
        (
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ),
    ),
    "BSD": LicenseFamily(
        ("BSD License", "BSD-style license", "BSD-2-Clause", "BSD-3-Clause"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met",
        ),
    ),
    "ISC": LicenseFamily(
        ("ISC License",),
        (
            "SPDX-License-Identifier: ISC",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted",
        ),
    ),
    "MPL": LicenseFamily(
        ("Mozilla Public License", "MPL-2.0"),
        (
            "If a copy of the MPL was not distributed with this file, You can obtain one",
        ),
    ),
    "GPL": _gnu_family("General Public License", "GPL", ("2.0", "3.0")),
    "LGPL": _gnu_family("Lesser General Public License", "LGPL", ("2.1", "3.0")),
    "AGPL": _gnu_family("Affero General Public License", "AGPL", ("3.0",)),
    "CC-BY": _creative_commons_family("BY", "Attribution"),
    "CC-BY-SA": _creative_commons_family("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND": _creative_commons_family("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC": _creative_commons_family("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA": _creative_commons_family(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-NC-ND": _creative_commons_family(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "public-domain": LicenseFamily(
        ("CC0 1.0", "Creative Commons Zero", "Public Domain Dedication"),
        (
            "This work is dedicated to the public domain",
            "This is free and unencumbered software released into the public domain",
        ),
    ),
    "proprietary": LicenseFamily(
        sentences=(
            "All rights reserved",
            "Proprietary and confidential",
            "No part of this publication may be reproduced without prior written permission",
        )
    ),
}

# Spelling variants of the words in license names. A space also matches a hyphen.
SPELLINGS = {
    "License": ("Licence", "Licenses", "Licences"),
    "NonCommercial": ("Non Commercial", "No Commercial"),
    "NoDerivatives": ("NoDerivs", "No Derivatives", "No Derivs", "No Derivative Works"),
    "ShareAlike": ("Share Alike",),
}

# Phrases that come before and after the license name in a notice.
NOTICE_PREFIXES = (
    "",
    "License:",
    "SPDX-License-Identifier:",
    "Licensed under",
    "Licensed under the",
    "Released under the",
    "This work is licensed under the",
    "This work is licensed under a",
    "Text is available under the",
    "Distributed under the terms of the",
    "Use of this source code is governed by a",
    "This program is free software: you can redistribute it and/or modify it under the terms of",
    "Copyright (c) the authors. All rights reserved. Licensed under the",
)
NOTICE_SUFFIXES = (
    "",
    "4.0",
    "4.0 International License",
    "version 2.0",
    "version 3",
    "or any later version",
    "that can be found in the LICENSE file",
)

# Synthetic negative examples that use license vocabulary but are not license notices.
HARD_NEGATIVES = (
    "She studied at MIT and has a license to practise",
    "The Apache web server was released under a new version",
    "The general public has all the rights that are reserved for members",
    "A gnu is an antelope of the lesser plains",
    "Please cc me by Friday, with attribution for the creative work on the commons",
    "BSD and Mozilla are software projects with a public domain name",
    "This work is licensed under the terms of a separate agreement",
    "Permission is hereby granted to park free of charge",
)
