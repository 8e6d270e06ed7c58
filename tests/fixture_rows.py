"""Classification rows built from the rule descriptions (made up for the tests).

Each row: source, title, description ('=' means equal to the title), url,
pass-one (reason or 'ok', validity), pass-two (reason or 'ok', validity),
relevance score of the normalised title (None when rejected).
"""

U0 = "https://x.co.mz/p"
U1 = "https://x.co.mz/vaga/a/"
NBSP = " "

ROWS = [
    ("bci", "Motoristas", "=", U0, ("ok", 45), ("ok", 45), 35),
    ("contact_mz", "Procurement Officer", "=", U1, ("ok", 75), ("ok", 75), 40),
    ("bci", "Técnico", "=", U1, ("insufficient_job_evidence", 0), ("insufficient_job_evidence", 0), None),
    ("vodacom_mz", "{{ job.title }}", "=", U1, ("navigation", 0), ("navigation", 0), None),
    ("absa", "Marketing-Officer", "=", U1, ("navigation", 0), ("navigation", 0), None),
    ("bni", "Concurso Público nº 12/2026", "=", U1, ("procurement", 0), ("procurement", 0), None),
    ("enh", "Request for Quotation - laptops", "=", U0, ("procurement", 0), ("procurement", 0), None),
    ("bci", "Relatório Anual 2025", "=", U0, ("institutional_page", 0), ("institutional_page", 0), None),
    ("bni", "Institucional", "=", U0, ("institutional_page", 0), ("institutional_page", 0), None),
    ("cim", "Gestor de Parcerias Institucionais", "=", U1, ("ok", 75), ("ok", 75), 50),
    ("unjobs", "Closing Soon", "=", U0, ("search_filter", 0), ("search_filter", 0), None),
    ("unjobs", "Maputo, Mozambique 36", "=", U0, ("location_filter", 0), ("location_filter", 0), None),
    ("emprego_co_mz", "Comunicação e Marketing", "=", U0, ("category", 0), ("category", 0), None),
    ("cim", "Motorista e Assistente", "=", U1, ("category", 0), ("category", 0), None),
    ("cim", "Motorista e Assistente de Armazém", "=", U1, ("ok", 75), ("ok", 75), 25),
    ("unjobs", "UNICEF: United Nations Children's Fund", "=", U0, ("organization", 0), ("organization", 0), None),
    ("unjobs", "OMS: Consultor nacional", "=", U0, ("ok", 45), ("ok", 45), 45),
    ("bci", "Aderir ao eBanking", "=", U0, ("insufficient_job_evidence", 5), ("insufficient_job_evidence", 5), None),
    ("bci", "Aviso geral ao público", "=", U1, ("insufficient_job_evidence", 35), ("insufficient_job_evidence", 35), None),
    ("bci", "Aviso geral ao público", "Texto próprio do aviso", U1, ("ok", 45), ("ok", 45), 45),
    ("movitel", "Gestor – Maputo", "=", U0, ("ok", 45), ("ok", 70), 30),
    ("un_mozambique", "UNICEF • Apelo anual", "=", U0, ("insufficient_job_evidence", 5), ("organization", 0), None),
    ("bni", "TÉCNICO DE REDES", "=", U0, ("ok", 45), ("ok", 45), 15),
    ("bni", "Préoficial de turno", "=", U0, ("insufficient_job_evidence", 5), ("insufficient_job_evidence", 5), None),
    ("bci", "Visão, Missão e Valores", "=", U0, ("institutional_page", 0), ("institutional_page", 0), None),
    ("bci", None, None, U1, ("insufficient_job_evidence", 0), ("insufficient_job_evidence", 0), None),
    ("cim", "Política de Cookies e Gestor", "=", U1, ("ok", 75), ("ok", 75), -60),
    ("absa", "Auditor Interno", "=", U1, ("ok", 75), ("ok", 75), 30),
    ("totalenergies", "Buyer M/F", "=", U1, ("ok", 75), ("ok", 75), -15),
    ("movitel", f"Gestor{NBSP}de{NBSP}Frota", "=", U0, ("ok", 45), ("ok", 70), 30),
]

# Sources whose names count as trusted in these rows.
TRUSTED_FOR_ROWS = ["totalenergies", "vodacom", "bci", "millennium", "unjobs", "reliefweb"]
