"""Column lists of the staged relations."""

# The 14 columns of a speaker list, in file order.
SPEAKER_COLUMNS = (
    "speaker_first_name",
    "speaker_last_name",
    "speaker_title",
    "company_name",
    "speaker_linkedin",
    "talk_title",
    "event_name",
    "event_date",
    "event_location",
    "website",
    "city",
    "state",
    "category",
    "source_url",
)

# The 14 columns of an export contact list, in file order.
CONTACT_COLUMNS = (
    "first_name",
    "last_name",
    "email",
    "email_status",
    "title",
    "company_name",
    "company_website",
    "person_linkedin_url",
    "city",
    "state",
    "event_name",
    "event_date",
    "event_location",
    "talk_title",
)

# Directory fields a matched speaker takes over.
DIRECTORY_CONTACT_COLUMNS = (
    "first_name",
    "last_name",
    "email",
    "email_status",
    "title",
    "company_name",
    "company_website",
    "person_linkedin_url",
    "city",
    "state",
)

EVENT_CONTEXT_COLUMNS = ("event_name", "event_date", "event_location", "talk_title")
