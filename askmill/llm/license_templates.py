"""Templates for license detection: license names and their standard notices."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Text that identifies a license. An ``exact`` template must match in full, word for word."""

    name: str
    label: str
    text: str
    exact: bool = False


def _make_name_templates(
    *labelled_phrases: tuple[str, str]
) -> tuple[LicenseTemplate, ...]:
    return tuple(
        LicenseTemplate(phrase, label, phrase, exact=True)
        for label, phrase in labelled_phrases
    )


COMMON_NAME_TEMPLATES = _make_name_templates(
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)

OTHER_NAME_TEMPLATES = _make_name_templates(
    ("lgpl", "lesser general public license"),
    ("agpl", "affero general public license"),
    ("mpl", "mozilla public license"),
    ("epl", "eclipse public license"),
    ("bsd", "bsd license"),
    ("bsd", "bsd 2 clause"),
    ("bsd", "bsd 3 clause"),
    ("isc", "isc license"),
    ("cc", "creative commons"),
    ("cc", "cc by"),
    ("proprietary", "all rights reserved"),
    ("mit", "spdx license identifier mit"),
    ("apache", "spdx license identifier apache"),
    ("gpl", "spdx license identifier gpl"),
)

# The opening text of each license's standard notice, as published by the license steward.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "mit grant",
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        and associated documentation files (the "Software"), to deal in the Software without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute,
        sublicense, and/or sell copies of the Software""",
    ),
    LicenseTemplate(
        "apache notice",
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at""",
    ),
    LicenseTemplate(
        "gpl notice",
        "gpl",
        """This program is free software: you can redistribute it and/or modify it under the terms of the
        GNU General Public License as published by the Free Software Foundation""",
    ),
    LicenseTemplate(
        "bsd grant",
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: Redistributions of source code must retain the
        above copyright notice, this list of conditions and the following disclaimer.""",
    ),
    LicenseTemplate(
        "isc grant",
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
        fee is hereby granted, provided that the above copyright notice and this permission notice appear
        in all copies.""",
    ),
    LicenseTemplate(
        "mpl notice",
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
        the MPL was not distributed with this file, You can obtain one at""",
    ),
    LicenseTemplate(
        "unlicense dedication",
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software""",
    ),
)

TEMPLATES = COMMON_NAME_TEMPLATES + OTHER_NAME_TEMPLATES + NOTICE_TEMPLATES
