"""Templates for detecting licenses by name or by common notice text."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """An excerpt of a license notice. Key phrases are required to match; other words may differ.

    If no key phrases are given, the entire text is treated as one key phrase.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


NAME_TEMPLATES = (
    LicenseTemplate("mit", "MIT License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("gpl", "General Public License"),
)

NOTICE_TEMPLATES = (
    LicenseTemplate(
        "agpl", "GNU Affero General Public License", ("Affero General Public",)
    ),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache", "Version 2"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate("cc-by", "Licensed under CC BY 4.0", ("CC BY 4",)),
    LicenseTemplate(
        "cc-by", "Creative Commons Attribution 4.0 International", ("Attribution 4",)
    ),
    LicenseTemplate("cc-by-nc", "Licensed under CC BY-NC 4.0", ("CC BY-NC",)),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-sa", "Licensed under CC BY-SA 4.0", ("CC BY-SA",)),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0 Universal", ("CC0",)),
    LicenseTemplate(
        "gpl-2.0", "GNU General Public License, version 2", ("GNU", "version 2")
    ),
    LicenseTemplate(
        "gpl-3.0", "GNU General Public License, version 3", ("GNU", "version 3")
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    LicenseTemplate(
        "lgpl", "GNU Lesser General Public License", ("Lesser General Public",)
    ),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        ("is hereby granted", "free of charge"),
    ),
    LicenseTemplate("mpl", "Mozilla Public License"),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered", "public domain"),
    ),
)
