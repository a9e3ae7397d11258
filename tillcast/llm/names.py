"""Common personal names and letters by script, for name detection and surrogate generation."""

from dataclasses import dataclass

# Honorifics that precede a name.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Mlle Sr Sra Señor Señora Господин Госпожа".split()


@dataclass(frozen=True)
class Script:
    """A script's letters, common given names by gender, and gendered surname suffixes."""

    name: str
    consonants: str
    vowels: str
    female: str
    male: str
    endings: str

    @property
    def letter(self) -> str:
        """Regex pattern that matches any letter of this script."""
        return rf"\p{{Is{self.name}}}"


SCRIPTS = [
    Script(
        "Latin",
        consonants="bdfghklmnprstvz",
        vowels="aeiou",
        female="""Alice Amanda Anna Barbara Camille Carmen Charlotte Claire Claudia Elena Elizabeth Emily Emma
            Hannah Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lucía Margaret Maria Marie Mary
            Monika Nicole Olivia Patricia Sabine Sarah Sofia Sophie Susan Ursula""",
        male="""Alejandro Andreas Andrew Antonio Carlos Charles Christopher Daniel David Diego François George
            Hans Jacques James Javier John José Joseph Juan Klaus Louis Luis Manuel Matthew Michael Miguel
            Nicolas Paul Peter Pierre Richard Robert Stefan Steven Thomas William Wolfgang""",
        endings="ová ova eva ska cka ski cki ov ev dóttir",
    ),
    Script(
        "Cyrillic",
        consonants="бвгдзклмнпрстфш",
        vowels="аеиоу",
        female="Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
        male="Александр Алексей Андрей Владимир Дмитрий Иван Максим Михаил Николай Павел Сергей Юрий",
        endings="ова ева ина ская ов ев ин ский овна евна ович евич",
    ),
    Script(
        "Greek",
        consonants="βγδζθκλμνπρτφχ",
        vowels="αειο",
        female="Αικατερίνη Άννα Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
        male="Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
        endings="ου ού ος ός ης ής ας άς η ή α ά",
    ),
]
