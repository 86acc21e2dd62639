"""Text templates and marker phrases used to detect common licences."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A licence notice that may match partially, with key phrases that must appear verbatim in any match."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


# Phrases whose every occurrence is reported, keyed by label.
MARKER_PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}

# The standard notices and opening sentences of widely used licences, labelled by SPDX identifier or family.
LICENSE_TEMPLATES = (
    LicenseTemplate(
        "agpl",
        "under the terms of the GNU Affero General Public License",
        ("affero general public license",),
    ),
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("apache license", "2.0"),
    ),
    LicenseTemplate(
        "apache-2.0",
        "www.apache.org/licenses/LICENSE-2.0",
        ("apache.org", "license-2.0"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "bsl-1.0",
        "Distributed under the Boost Software License, Version 1.0",
        ("boost software license",),
    ),
    LicenseTemplate(
        "cc-by",
        "Creative Commons Attribution 4.0 International License",
        ("commons attribution 4.0",),
    ),
    LicenseTemplate(
        "cc-by-nc",
        "Creative Commons Attribution-NonCommercial",
        ("attribution-noncommercial",),
    ),
    LicenseTemplate("cc-by-nc", "CC BY-NC", ("cc by-nc",)),
    LicenseTemplate(
        "cc-by-nd",
        "Creative Commons Attribution-NoDerivatives",
        ("attribution-noderivatives",),
    ),
    LicenseTemplate("cc-by-nd", "CC BY-ND", ("cc by-nd",)),
    LicenseTemplate(
        "cc-by-sa",
        "Creative Commons Attribution-ShareAlike",
        ("attribution-sharealike",),
    ),
    LicenseTemplate("cc-by-sa", "CC BY-SA", ("cc by-sa",)),
    LicenseTemplate("cc0-1.0", "CC0 1.0 Universal", ("cc0",)),
    LicenseTemplate(
        "epl",
        "under the terms of the Eclipse Public License",
        ("eclipse public license",),
    ),
    LicenseTemplate(
        "gfdl",
        "under the terms of the GNU Free Documentation License",
        ("free documentation license",),
    ),
    LicenseTemplate(
        "gpl-2.0",
        "GNU General Public License, version 2",
        ("gnu general public license", "version 2"),
    ),
    LicenseTemplate(
        "gpl-2.0",
        "GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
        ("gnu general public license", "version 2"),
    ),
    LicenseTemplate(
        "gpl-3.0",
        "GNU General Public License, version 3",
        ("gnu general public license", "version 3"),
    ),
    LicenseTemplate(
        "gpl-3.0",
        "GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
        ("gnu general public license", "version 3"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("with or without fee", "hereby granted"),
    ),
    LicenseTemplate(
        "lgpl",
        "under the terms of the GNU Lesser General Public License",
        ("lesser general public license",),
    ),
    LicenseTemplate("mit", "under the MIT License", ("mit license",)),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files",
        ("hereby granted", "free of charge", "associated documentation"),
    ),
    LicenseTemplate(
        "mpl-2.0",
        "the terms of the Mozilla Public License, v. 2.0",
        ("mozilla public license", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    *(
        LicenseTemplate(
            label, f"SPDX-License-Identifier: {label}", (f"identifier: {label}",)
        )
        for label in (
            "agpl",
            "apache-2.0",
            "bsd",
            "gpl-2.0",
            "gpl-3.0",
            "isc",
            "lgpl",
            "mit",
            "mpl-2.0",
        )
    ),
)
