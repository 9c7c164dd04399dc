"""Reference data on names and scripts for the PII operators."""

# Common given names by script and gender. A listed name is replaced by another from the same list.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """
        Alice Amanda Anna Barbara Camille Carmen Catherine Charlotte Claire Elena Elizabeth Emily
        Emma Françoise Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía
        Margaret Maria María Marie Mary Monika Nancy Olivia Patricia Sabine Sarah Sophie Susan
        Ursula
    """.split(),
    (
        "latin",
        "male",
    ): """
        Alexander Andreas Andrew Antonio Bob Brian Carlos Charles Daniel David Edward François
        George Hans Henry Jacques James Javier John José Joseph Juan Jürgen Kevin Klaus Louis Luis
        Matthew Michael Miguel Nicolas Paul Peter Pierre Richard Robert Stefan Steven Thomas William
    """.split(),
    (
        "cyrillic",
        "female",
    ): """
        Анастасия Анна Екатерина Елена Ирина Мария Наталья Оксана Ольга Светлана Татьяна Юлия
    """.split(),
    (
        "cyrillic",
        "male",
    ): """
        Александр Алексей Андрей Борис Владимир Дмитрий Иван Михаил Николай Олег Павел Сергей
    """.split(),
    (
        "greek",
        "female",
    ): "Αγγελική Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Ανδρέας Γεώργιος Δημήτρης Ιωάννης Κώστας Νίκος Πέτρος Χρήστος".split(),
}

# Honorifics that indicate a name follows.
TITLES = "Dr Frau Herr Madame Miss Mlle Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()

# Name suffixes that indicate gender and are therefore preserved in the surrogate.
GENDER_ENDINGS = """
    a o ova ov eva ev ska ski dóttir son
    а я ова ов ева ев ина ин ская ский вна вич
    α η ας ης ος ου
""".split()

# Per script: (vowels used in surrogates, consonants used in surrogates, other vowels).
ALPHABETS = {
    "Latin": ("aeiou", "bcdfghklmnprstvz", "yàáâãäåæèéêëìíîïòóôõöøœùúûüý"),
    "Cyrillic": ("аеиоу", "бвгдзклмнпрст", "ёыэюяєії"),
    "Greek": ("αεηιο", "βγδθκλμνπρτφ", "υωάέήίόύώ"),
}
