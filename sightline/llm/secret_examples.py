"""Synthetic training data for the secret tagger: random strings in credential formats, plus hard negatives.

Corpora have no labelled secrets, and real secrets must not be retained for training. The tagger is therefore
trained on lines generated here and embedded in text from the corpus.
"""

import re
import string
from random import Random

_ALPHABETS = {
    "a": string.ascii_lowercase,
    "9": string.digits,
    "x": string.digits + "abcdef",
    "X": string.digits + "ABCDEF",
    "U": string.digits + string.ascii_uppercase,
    "m": string.digits + string.ascii_letters,
    "b": string.digits + string.ascii_letters + "+/",
    "u": string.digits + string.ascii_letters + "-_",
}

# In the templates below, <m20> expands to 20 random characters from alphabet m, and {} marks the secret.
# Vendor-specific formats that are recognizable in any context.
_VENDOR_SECRET_FORMATS = (
    "AIza<u35>",
    "AKIA<U16>",
    "ASIA<U16>",
    "eyJ<m33>.eyJ<m60>.<u43>",
    "ghp_<m36>",
    "glpat-<u20>",
    "hf_<m34>",
    "npm_<m36>",
    "sk-<m48>",
    "sk_live_<m24>",
    "xoxb-<912>-<913>-<m24>",
)
# Generic formats that are only identifiable as secrets from the preceding context.
_GENERIC_SECRET_FORMATS = """
    <x32> <x40> <x64> <X32> <X40> <U20> <m10> <m14> <m20> <m32> <b40> <b22>== <u43>
    <a6><93> <U1><a7><92> <m5>!<m6> <m4>#<m4>$<m3> <x8>-<x4>-<x4>-<x4>-<x12>
""".split()
_SECRET_NAMES = """
    access_key access_token api_key apikey auth auth_token client_secret credentials db_pass passphrase passwd
    password private_key pwd secret secret_key token
""".split()
_NON_SECRET_NAMES = (
    "author build color file_name host id max_tokens name sort_key user version".split()
)
_ASSIGNMENTS = (
    'NAME = "{}"',
    "NAME = '{}'",
    "NAME = {}",
    "NAME={}",
    "NAME: {}",
    '"NAME": "{}",',
    "export NAME={}",
    "--NAME {}",
)
_PHRASES = (
    "Authorization: Basic {}",
    "Authorization: Bearer {}",
    "https://<a6>.example.com/<a5>?token={}&page=<91>",
    "postgres://<a5>:{}@<a6>.example.com/<a4>",
    "the password is {}",
    "X-Api-Key: {}",
)
_NON_SECRET_VALUES = (
    "<916>",
    "<94>",
    "<94>-<92>-<92>",
    "<93>.<92>.<93>.<92>",
    "<91>.<92>.<91>",
    "+1 (<93>) <93>-<94>",
    "#<x6>",
    "<a7>.<92>@<a4><91>.example.com",
    "https://www.example.org/<a6>/<a8>-<94>.html",
    "/usr/<a5>/<a6>_<a4>.py",
    "<x8>-<x4>-<x4>-<x4>-<x12>",
    "<x7>",
    "<a8>",
    "<a5>_<a6>",
    "getElementById",
    "true",
)
_PLACEHOLDERS = (
    "",
    "${<a8>}",
    "********",
    "None",
    "null",
    "os.environ",
    "<a3>()",
    "<92>",
)


def generate_synthetic_line(rng: Random) -> tuple[str, str, str]:
    """Return a random line as (prefix, secret, suffix). 40% are negative examples, with an empty secret."""
    draw = rng.random()
    if draw < 0.15:
        template, value, is_secret = "{}", rng.choice(_VENDOR_SECRET_FORMATS), True
    elif draw < 0.45:
        template, value, is_secret = (
            _random_assignment(rng, _SECRET_NAMES),
            rng.choice([*_VENDOR_SECRET_FORMATS, *2 * _GENERIC_SECRET_FORMATS]),
            True,
        )
    elif draw < 0.6:
        template, value, is_secret = (
            rng.choice(_PHRASES),
            rng.choice([*_VENDOR_SECRET_FORMATS, *2 * _GENERIC_SECRET_FORMATS]),
            True,
        )
    elif draw < 0.78:
        template, value, is_secret = "{}", rng.choice(_NON_SECRET_VALUES), False
    elif draw < 0.9:
        template, value, is_secret = (
            _random_assignment(rng, _NON_SECRET_NAMES),
            rng.choice(_NON_SECRET_VALUES),
            False,
        )
    elif draw < 0.95:
        template, value, is_secret = (
            _random_assignment(rng, _SECRET_NAMES),
            rng.choice(_PLACEHOLDERS),
            False,
        )
    else:
        template, value, is_secret = (
            rng.choice(("{}", "the {} is")),
            rng.choice(_SECRET_NAMES),
            False,
        )
    prefix, suffix = (_fill(rng, part) for part in template.split("{}"))
    value = _fill(rng, value)
    return (prefix, value, suffix) if is_secret else (prefix + value, "", suffix)


def _random_assignment(rng: Random, names: list[str]) -> str:
    name = rng.choice(names)
    return rng.choice(_ASSIGNMENTS).replace(
        "NAME", rng.choice([name, name, name.upper()])
    )


def _fill(rng: Random, template: str) -> str:
    return re.sub(
        r"<(\w)(\d+)>",
        lambda match: "".join(rng.choices(_ALPHABETS[match[1]], k=int(match[2]))),
        template,
    )
