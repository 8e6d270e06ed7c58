"""Word lists and patterns of the vacancy rules, kept as data.

These values define the semantics of the classification cascade and the
relevance score; they must stay exactly as written for results to match
earlier runs of the store.  Every list is in its natural order.
"""

# Job role words (Portuguese, then English).  A title that names one of them
# as a whole word, optionally with the plural ending "es" or "s", carries
# evidence of being a vacancy.  The list is only ever used to add points.
JOB_ROLE_KEYWORDS = [
    # Portuguese
    "gestor", "gestora", "gerente", "técnico", "tecnico", "técnica",
    "engenheiro", "engenheira", "assistente", "coordenador", "coordenadora",
    "director", "diretor", "directora", "diretora", "analista", "consultor",
    "consultora", "motorista", "estagiário", "estagiario", "estagiária",
    "estagiaria", "estágio", "estagio", "chefe", "supervisor", "supervisora", "agente", "oficial",
    "contabilista", "auditor", "auditora", "secretário", "secretario",
    "secretária", "secretaria", "recepcionista", "enfermeiro", "enfermeira",
    "professor", "professora", "formador", "formadora", "electricista",
    "eletricista", "mecânico", "mecanico", "soldador", "pedreiro",
    "carpinteiro", "cozinheiro", "cozinheira",
    "guarda", "vendedor", "vendedora", "caixa", "operador", "operadora",
    "especialista", "representante", "administrador", "administradora",
    "jurista", "advogado", "advogada", "médico", "medico", "médica",
    "farmacêutico", "farmaceutico", "nutricionista", "psicólogo",
    "psicologo", "arquitecto", "arquiteto", "topógrafo", "topografo",
    "inspector", "inspetor", "fiscal", "comprador", "compradora",
    "logístico", "logistico", "armazenista", "condutor", "piloto",
    "empregado", "empregada", "estivador", "sinaleiro", "recrutador",
    "recrutadora", "programador", "programadora", "desenvolvedor",
    "desenvolvedora", "instrutor", "instrutora", "auxiliar", "ajudante",
    "camionista", "cobrador", "cobradora", "receptor", "atendente",
    "digitador", "digitadora", "controlador", "controladora", "banqueiro",
    "orçamentista", "orcamentista", "químico", "quimico", "biólogo",
    "biologo", "geólogo", "geologo", "socorrista", "bombeiro",
    # English
    "manager", "officer", "engineer", "coordinator", "driver",
    "technician", "consultant", "intern", "internship", "specialist",
    "analyst", "assistant", "supervisor", "representative", "executive",
    "clerk", "accountant", "secretary", "guard", "cleaner", "receptionist",
    "administrator", "director", "auditor", "electrician", "mechanic",
    "welder", "mason", "carpenter", "cook", "chef", "cashier", "operator",
    "nurse", "teacher", "trainer", "lawyer", "doctor", "pharmacist",
    "architect", "surveyor", "inspector", "buyer", "warehouse", "security",
    "developer", "programmer", "recruiter", "instructor", "salesperson",
    "controller", "chemist", "biologist", "geologist", "paramedic",
    "firefighter", "attendant", "storekeeper", "foreman", "planner",
    "advisor", "adviser", "head of", "vice president",
    "consultancy",
]

# URL shapes of a vacancy detail page (regular expressions, searched
# case-insensitively anywhere in the url).
JOB_URL_PATTERNS = [
    r"/vaga/", r"/vagas/", r"/emprego/", r"/empregos/",
    r"/oferta-de-emprego/", r"/ofertas-de-emprego/", r"/oferta/",
    r"/job/", r"/jobs/", r"/job-detail", r"/jobdetail",
    r"/vacanc", r"/vacature", r"/career-detail", r"/careers/.*\d",
    r"/detailoffre", r"[?&]idoffre=", r"[?&]jobid=", r"[?&]job_id=",
    r"/offre-de-emploi/", r"/recrutamento/oferta", r"/position/",
    r"/opportunit", r"/vacancies/\d", r"/duty_stations/.*\d",
    r"/wd\d+\.myworkdayjobs\.com/.*/job/",
]

# Phrases of tender, quotation and procurement notices (plain substrings of
# the lower-cased text).
PROCUREMENT_PHRASES = [
    "concurso público para fornecimento",
    "concurso público para aquisição",
    "anúncio de concurso",
    "aviso de concurso",
    "convite à apresentação de propostas",
    "convite a apresentação de propostas",
    "convite para apresentação de propostas",
    "request for proposal",
    "request for proposals",
    "request for quotation",
    "request for quotations",
    "invitation to bid",
    "invitation for bid",
    "invitation for bids",
    "tender notice",
    "tender document",
    "tender for the supply",
    "notice of tender",
    "expression of interest",
    "manifestação de interesse",
    "aquisição de bens e serviços",
    "aquisição de bens",
    "fornecimento de equipamentos",
    "fornecimento de bens",
    "fornecimento de material",
    "fornecimento de materiais",
    "solicitação de cotação",
    "pedido de cotação",
    "solicitação de propostas",
    "consultoria institucional",
    "caderno de encargos",
    "termos de referência para aquisição",
    "termos de referência para contratação de fornecedor",
]

# Procurement regular expressions, searched in the lower-cased text.  Written
# with Python semantics: \s is Unicode white space, \d a Unicode digit and \b
# a Unicode word boundary; ``rules`` translates them for the JVM.
PROCUREMENT_REGEXES = [
    r"concursos?\s*(público)?\s*n[ºo°.]*\s*\d",
    r"\brfp\b",
    r"\brfq\b",
    r"\(rfp\)",
    r"\(rfq\)",
]

# Institutional and product pages (plain substrings of the lower-cased text).
INSTITUTIONAL_PHRASES = [
    "relatório anual",
    "relatório e contas",
    "relatório de sustentabilidade",
    "monitoria de acesso",
    "para a minha instituição",
    "serviços financeiros gratuitos",
    "compromisso de gestão",
    "compromisso de gestão sócio-ambiental",
    "carteira de imóveis",
    "responsabilidade social",
    "acesso às contas",
    "preçário completo",
    "preçário",
    "código de conduta",
    "governo corporativo",
    "estrutura accionista",
    "estrutura acionista",
    "política de privacidade",
    "termos e condições de utilização",
    "mapa do site",
    "quem somos",
    "sobre nós",
    "visão - missão",
    "visão – missão",
    "missão e valores",
    "visão, missão e valores",
    "ative o javascript",
    "active o javascript",
    "enable javascript",
    "javascript is disabled",
    "reactivar cartão",
    "onde estamos",
    "linhas de financiamento",
]

# Short institutional phrases that only count as the whole text, after runs
# of white space, hyphens, dashes and commas are collapsed to one space.
INSTITUTIONAL_EXACT_PHRASES = [
    "institucional",
    "visão missão valores",
    "visão missão e valores",
    "governo corporativo",
    "estrutura corporativa",
    "quem somos",
    "sobre nós",
]

# Search filter chips (whole lower-cased, stripped text).
FILTER_CHIP_PHRASES = [
    "duty stations",
    "organizations",
    "closing soon",
    "recrutamento e selecção",
    "recrutamento e seleção",
]

# Rejection reasons of the cascade, in the order the rules are tried.
REASONS = [
    "insufficient_job_evidence",
    "navigation",
    "procurement",
    "institutional_page",
    "search_filter",
    "location_filter",
    "category",
    "organization",
]

# Report counter per rejection reason (unknown reasons count as
# rejected_insufficient_evidence).
REASON_TO_STAT_KEY = {
    "navigation": "rejected_navigation",
    "search_filter": "rejected_search_filter",
    "location_filter": "rejected_location_filter",
    "institutional_page": "rejected_institutional_page",
    "procurement": "rejected_procurement",
    "category": "rejected_category",
    "organization": "rejected_organization",
    "insufficient_job_evidence": "rejected_insufficient_evidence",
}

# Readable label per rejection reason (unknown reasons show as themselves).
REASON_LABELS = {
    "navigation": "Navegação/template",
    "search_filter": "Filtro de pesquisa",
    "location_filter": "Filtro de localização",
    "institutional_page": "Página institucional",
    "procurement": "Concurso/RFP",
    "category": "Categoria genérica",
    "organization": "Organização sem cargo",
    "insufficient_job_evidence": "Evidência insuficiente",
}

# Relevance score vocabularies.
# Title substrings that add 25 points (plain substrings: "it" also matches
# inside "auditor").
HIGH_VALUE_KEYWORDS = [
    "engenheiro",
    "developer",
    "it",
    "gestor",
    "formador",
    "eletricista",
    "manager",
    "analista",
    "financeiro",
    "procurement",
    "electric",
    "tecnico",
]

# Source-name fragments of trusted sources (30 points).
TRUSTED_SOURCES = [
    "energia_costa",
    "telecom_vita",
    "banco_aurora",
    "banco_horizonte",
    "onu_vagas",
    "ajuda_feed",
]

# Title substrings that cost 100 points.
BAD_KEYWORDS = [
    "cookie",
    "política",
    "privacidade",
    "subscribe",
    "login",
    "register",
    "faq",
]

# Company written when a source gives none.
UNKNOWN_COMPANY = "Desconhecida"

# Words that mark the element holding a whole job card on card pages.
CARD_MARKERS = ["apply", "aplicar"]
# How many ancestors of a detail link are searched for the card.
CARD_MAX_ANCESTORS = 6
# Characters of card text kept as the description.
CARD_DESCRIPTION_CHARS = 400

# Classification thresholds: shortest acceptable title, validity needed to
# accept a candidate, longest title that earns the length bonus.
MIN_TITLE_LENGTH = 8
VALIDITY_THRESHOLD = 40
MAX_BONUS_TITLE_LENGTH = 120
