"""Synthetic labelled sentences for bootstrapping the personal-data tagger.

All names, numbers and credentials are randomly generated and do not refer to real people. Each kind is paired with
hard negatives: birth dates with other dates, secrets with checksums, and personal names with titles and places.
"""

from __future__ import annotations

import re
import string
from random import Random

from pyspark.sql import DataFrame, SparkSession

from finpanel.llm.tagger import Span
from finpanel.session import create_small_dataframe

LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)

# Each template lists semicolon-separated variants. ``<kind ...>`` marks a span and ``{name}`` is a placeholder.
_SENTENCE_TEMPLATES = (
    "{honorific} <name {surname}>;with {honorific} <name {surname}> and {words};{honorific} <name {surname}>'s {word}",
    "{honorific} <name {surname}> {common} {words};{common} {honorific} <name {surname}> {verb} {words}",
    "{honorific} <name {surname}>, {words};{honorific} <name {surname}> {common} {honorific} <name {surname}>",
    "{honorific} <name {surname}> {common} <email {email}>;<email {email}> {common} {honorific} <name {surname}>",
    "{honorific} <name {person}>;{honorific} <name {person}> {words};{honorific} <name {person}>'s {word}",
    "{common} {honorific} <name {person}> {verb} {words};{honorific} <name {person}>, {words}",
    '({words} {honorific} <name {named}>);{words}: "{honorific} <name {named}> {words}";{honorific} <name {named}>?',
    "{honorific} <name {named}> {common} {Word};{honorific} <name {named}> {filler} {Word} {words}",
    "{words} {honorific} <name {named}>'s {words};{honorific} <name ^'{Word}> {words};{honorific} <name ^'{Word}>",
    "{naming} <name {person}>;{naming} <name {person}> and {words};{naming} <name {given}>",
    "{greeting} <name {person}>,;{greeting} <name {given}>,;{farewell},\n<name {person}>\n;{farewell}, <name {person}>",
    "{role}{is}<name {person}>;{role} <name {person}>;<name {given} {Word}> {verb} {words};<name {given} {Word}>",
    "{reach} <name {person}> at <email {email}>;{reach} <name {person}> on <phone {phone}>",
    "<name {given} {Word}> (<email {email}>);<name {person}>, <address {address}>",
    "<email {email}>;{mail}{is}<email {email}>;write to <email {email}> or {words}",
    "<email {veiled_email}>;{mail}{is}<email {veiled_email}>",
    "<phone {phone}>;{telephone}{is}<phone {phone}>",
    "{telephone}{is}<phone {local_phone}>;({telephone} <phone {local_phone}>)",
    "{reach} {whom} <phone {local_phone}>;{reach} {whom} <phone {phone}>",
    "<ip {ip}>;{host}{is}<ip {ip}>;from <ip {ip}> port {count}",
    "<card {card}>;{payment}{is}<card {card}>",
    "<address {address}>;{residing} <address {address}>",
    "{residing} <address {address}>, {words};{words} at <address {address}>",
    "{born} <birth_date {date}>;{birthday}{is}<birth_date {date}>;<name {person}>, {born} <birth_date {date}>",
    "{identifier}{is}<id_number {id}>;{identifier} <id_number {id}>;<id_number ###-##-####>;<id_number {iban}>",
    "{credential}{is}<secret {key}>;{credential}{is}<secret {password}>;Bearer <secret {key}>",
    '{credential}{assign}"<secret {key}>";{credential}{assign}"<secret {password}>";"{credential}": "<secret {key}>"',
    "{credential}{assign}'<secret {key}>';{credential}{assign}'<secret {password}>';{credential}{assign}<secret {key}>",
    "{event} {date};{word} on {date};{event} {date}, {words}",
    "{date};{words} {month};{words} {year};{month} {year};{year}-{year};at {time};{date} {time}",
    '{reference}{is}{code};{reference} {code};{digest}{is}{hash};{digest}{assign}"{hash}";{hash}',
    "{amount};{amount} {words} {amount};{version};version {version};{title} {version};{title}, version {version}",
    "{title};the {title};{words} in {Word};{title} {verb} {words};{title}: {title};{words} under the {title}",
    "{Word}. {Word} {words};{Word}, {words};{words}. {Word}. {Word}. {Word};^^ ^^-^^ {version};^^^ {title}",
    "{words}. ^ {words};{words}.\n^ {words};^. {Word} {words};{words}. ^. {Word}. {Word} {words};^. ^. {Word} {words}",
    "^, {words};{words}.{signs} ^{signs} {words};^'{word} {words};{words} ^ {words};{Word}'s {words}",
    '{url};{word}.{word};{word}{is}"{word}";{word}{is}{count};{word}_{word}({count});| {word} | {amount} | {word} |',
    "{cue} {words};the {cue} is {words};{words} {cue}. {Word} {words};{cue}, {words}",
    "{words}. {Word} {words}, {words}.\n{Word} {words};{shout} {shout} {shout} {shout};{words} {signs} {words}",
    "{prose};{prose}. {Word} {prose};{title} {title} {title} {title} {title};{echo};{echo};{echo}",
)

# Each placeholder lists semicolon-separated variants. # expands to a digit and ^ to an uppercase letter.
_PLACEHOLDER_TEMPLATES = {
    "given": "Ahmed;Anna;Carlos;David;Elena;Emily;Hans;James;John;Laura;Li;Maria;Mary;Michael;Peter;Pierre;Sarah",
    "surname": "{Word};{Word};{Word};{Word};{Word};{Word};{Word}-{Word};Mc{Word};^'{Word}",
    "person": "{Word} {surname};{Word} {surname};{Word} {surname};{given} {surname};{Word} ^. {surname}",
    "named": "{surname};{surname};{person}",
    "honorific": "Mr.;Mrs.;Ms.;Dr.;Prof.;Mr;Mrs;Ms;Dr;Miss;Herr;Frau;Mme;Monsieur;Señor;Señora",
    "naming": "my name is;her name is;his name is;I am;signed by;written by;je m'appelle;ich heiße;me llamo",
    "greeting": "Dear;Hi;Hello;Hallo;Bonjour;Hola",
    "farewell": "Regards;Best regards;Sincerely;Thanks;Cheers",
    "role": "name;author;patient;customer;employee;applicant;attn",
    "verb": "said;says;wrote;has;was;is;works;joined",
    "reach": "call;contact;reach;ring;text;phone",
    "whom": "me at;me on;us at;us on;her at;him on;them at",
    "is": ": ;: ; is ; = ;=; ",
    "assign": ": ; = ;=",
    "mail": "email;e-mail;mail;from;to;contact",
    "mailbox": "{word};{word}.{word};{word}##;{word}_{word};{Word}.{Word};{word}.##;{word}+{word};{word}-{word}",
    "domain": "{word}.{ending};{word}.{word}.{ending};{word}#.{word}.{ending};{word}-{word}.{ending}",
    "ending": "com;org;net;edu;de;fr;io",
    "email": "{mailbox}@{domain}",
    "veiled_email": "{mailbox} [at] {word} [dot] {ending};{mailbox}(at){domain};{mailbox} at {word} dot {ending}",
    "telephone": "phone;phone number;tel;tel.;telephone;mobile;cell;fax;Telefon;téléphone;teléfono",
    "phone": "+# (###) ###-####;+## ## #### ####;+## # ## ## ## ##;+###########;(###) ###-####;###-###-####",
    "local_phone": "###-####;### ### ####;0## #### ####;0#### ######;0# ## ## ## ##;0###/#######;###.###.####",
    "host": "IP;IP address;host;client;server",
    "ip": "{byte}.{byte}.{byte}.{byte};{byte}.{byte}.{byte}.{byte};{quads}:{quads};{quad}:{quad}::{quad}:{quad}",
    "quads": "{quad}:{quad}:{quad}:{quad}",
    "payment": "card;card number;credit card;Visa;Mastercard",
    "card": "################;#### #### #### ####;####-####-####-####;#### ###### #####;####.####.####.####",
    "residing": "address:;the address is;I live at;lives at;moved to;ship to;deliver it to;Adresse:",
    "way": "Street;St;Avenue;Ave;Road;Rd;Lane;Drive;Boulevard;Court",
    "street": "{count} {Word} {way};{count} {Word} {Word} {way}",
    "address": "{street};{street};{street}, {Word};{street}, {Word}, ^^ #####;{foreign_street}, ##### {Word}",
    "foreign_street": "{Word} Straße {count};{count} rue {Word};Calle {Word} {count}",
    "born": "born;born on;was born on;geboren am;née le;nacido el",
    "birthday": "date of birth;DOB;birthday;birth date;birthdate;Geburtsdatum",
    "month": "January;February;March;April;May;June;July;August;September;October;November;December",
    "year": "19##;20##",
    "date": "{year}-0#-1#;0#/1#/{year};1#.0#.{year};{day} {month} {year};{month} {day}, {year};#/{day}/##",
    "day": "#;1#;2#",
    "time": "1#:3#;0#:4#:5#",
    "event": "on;since;until;date:;due date:;published;released on;updated:;founded on;was held on;the deadline is",
    "identifier": "SSN;social security number;passport;passport number;tax ID;national ID;account number;IBAN",
    "id": "###-##-####;#########;^########;^^#######;##-#######;{iban}",
    "iban": "^^####################;^^## #### #### #### #### ##;^^##^^^^##############",
    "credential": "password;passwd;pwd;secret;token;api_key;API key;access_token;secret_key;client_secret;Passwort",
    "key": "{hash};{jumble};{word}_{jumble};{word}-{jumble}",
    "password": "{word}##;{Word}####;{Word}#{word};{word}#{Word}#",
    "reference": "order;order number;invoice;ticket;item;ISBN;model;serial number;page;room;flight;error;ID",
    "code": "#####;########;##########;^^-####;^###;978-#-###-#####-#;####-####;{count}",
    "digest": "commit;sha256;md5;checksum;hash;revision;etag",
    "count": "#;##;###;####",
    "amount": "{count};{count};$##.##;#,###,###;##%;#.#####;### ###;{count}-{count};{count} x {count};-##;+#.#",
    "version": "#;#.#;#.#.#;#.##.#;v#.#",
    "title": "{Word} {Word};{Word} {Word} {Word};{Word} {institution};{Word} {Word} {institution};{Word} of {Word}",
    "institution": "University;Company;License;Act;Museum;River;City;Inc;Foundation;Times;Bank",
    "url": "https://{domain}/{word};www.{domain};/{word}/{word}/{word}.{word}",
    "cue": "{role};{telephone};{credential};{identifier};{payment};{birthday};{mail};{reach};address;dear;born;dot",
    "shout": "{WORD};{WORD},;{WORD}!;{WORD}!!;{WORD}.;{WORD}?!",
    "signs": "***;...;--;&;|;$$;%;(;);*",
    "filler": "{word};{word};{word};{common};{common}",
    "common": "the;of;and;to;in;a;is;that;for;on;at;by;with;from;was;it;my;your;or;de;la;le;el;en;der;die;und",
    "words": "{filler};{filler} {filler};{filler} {filler} {filler};{filler}, {filler} {filler}",
    "prose": "{words} {words} {words} {words} {words} {words}",
    "before": ";;{words} ;{Word} {words} ;{words}. ;{words}, ;{Word} ;{title} {words} ",
    "after": ";.;.; {words}; {words}.;, {words};. {Word} {words};!; {filler} {Word}; {filler} {title}",
}
_PLACEHOLDER_VARIANTS = {
    name: variants.split(";") for name, variants in _PLACEHOLDER_TEMPLATES.items()
}


def create_synthetic_dataset(
    spark: SparkSession, count: int = 8000, seed: int = 0
) -> DataFrame:
    """Return ``count`` synthetic rows of ``text`` and ``spans``. Add your own labelled data to improve accuracy."""
    return create_small_dataframe(
        spark, generate_synthetic_examples(count, seed), LABELLED_SCHEMA
    )


def generate_synthetic_examples(count: int, seed: int) -> list[tuple[str, list[Span]]]:
    """Generate (text, spans) pairs, cycling through the sentence templates so that they are used evenly."""
    generator = _ExampleGenerator(Random(seed))
    return [
        generator.example(_SENTENCE_TEMPLATES[i % len(_SENTENCE_TEMPLATES)])
        for i in range(count)
    ]


class _ExampleGenerator:
    def __init__(self, rng: Random):
        self._random = rng
        self._makers = {
            "word": self._word,
            "Word": lambda: self._word().capitalize(),
            "WORD": lambda: self._fill("{filler}").upper(),
            "echo": lambda: " ".join(
                [rng.choice([str, str.title])(self._fill("{filler}"))] * 20
            ),
            "byte": lambda: str(rng.randrange(rng.choice([10, 256, 256]))),
            "quad": lambda: f"{rng.getrandbits(16):x}",
            "hash": lambda: rng.randbytes(rng.choice([8, 16, 20, 32])).hex(),
            "jumble": lambda: "".join(
                rng.choices(string.ascii_letters + string.digits, k=rng.randint(12, 40))
            ),
        }

    def example(self, variants: str) -> tuple[str, list[Span]]:
        prefix = self._fill("{before}")
        suffix = self._fill("{after}")
        leading_text, *span_parts = re.split(
            r"<(\w+) (.*?)>", self._random.choice(variants.split(";"))
        )
        leading_text = self._fill(leading_text)
        use_uppercase = self._random.random() < 0.03
        if self._random.random() < 0.4:
            leading_text = leading_text[:1].upper() + leading_text[1:]
        apply_case = str.upper if use_uppercase else str
        text = apply_case(prefix + leading_text)
        spans = []
        for kind, value, trailing_text in zip(*[iter(span_parts)] * 3):
            value = apply_case(self._fill(value))
            spans.append(Span(kind, len(text), len(text) + len(value)))
            text += value + apply_case(self._fill(trailing_text))
        return text + apply_case(suffix), spans

    def _fill(self, template: str) -> str:
        def expand_placeholder(match: re.Match) -> str:
            if not match[1]:
                return self._random.choice(
                    string.digits if match[0] == "#" else string.ascii_uppercase
                )
            if match[1] in self._makers:
                return self._makers[match[1]]()
            return self._fill(self._random.choice(_PLACEHOLDER_VARIANTS[match[1]]))

        return re.sub(r"\{(\w+)\}|[#^]", expand_placeholder, template)

    def _word(self) -> str:
        length = self._random.choice([2, 3, 4, 5, 6, 7, 8, 10, 12, 16])
        return "".join(self._random.choices(string.ascii_lowercase + "éñü", k=length))
