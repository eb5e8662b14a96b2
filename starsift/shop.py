"""Shop-specific parsing configuration: URLs, UI labels and selectors."""

from dataclasses import dataclass


@dataclass(frozen=True)
class ShopConfig:
    """Labels and selectors used to parse a shop's pages. The defaults target a Ukrainian marketplace."""

    origin: str = "https://shop.example"
    source: str = "shop"

    # Product and seller subpages, excluded from product links.
    side_pages: tuple[str, ...] = (
        "/comments/",
        "/questions/",
        "/characteristics/",
        "/seller/",
    )

    # Lowercase substrings that identify an anti-bot challenge served instead of the requested page.
    challenge_markers: tuple[str, ...] = (
        "cf-chl-",
        "/cdn-cgi/challenge",
        "/cdn-cgi/l/chk_captcha",
        "managed challenge",
        "just a moment",
        "checking your browser",
        "cf-ray",
    )

    # Product pages: description selectors, in priority order.
    description_test_id: str = "product-description"
    description_tag: str = "rz-product-description"
    description_class: str = "product-about"

    # Product pages: specification keys for the brand and SKU, in priority order.
    brand_keys: tuple[str, ...] = (
        "Бренд",
        "Brand",
        "Виробник",
        "Производитель",
        "Марка",
    )
    sku_keys: tuple[str, ...] = (
        "Артикул",
        "Код",
        "Код виробника",
        "Код товара",
        "Модель",
        "SKU",
        "Part Number",
    )

    # Review pages: the star rating element and its required container.
    star_test_id: str = "stars-rating"
    star_container_tag: str = "rz-comment-rating"

    # Review pages: UI labels, Ukrainian first, then Russian.
    review_openers: tuple[str, ...] = ("Відгук від покупця.", "Отзыв от покупателя.")
    reply_captions: tuple[str, ...] = ("Відповісти", "Ответить")
    next_captions: tuple[str, ...] = ("Далі", "Следующая")

    # Review pages: labels for pros, cons and purchase details.
    pros_label: str = "Переваги:"
    cons_label: str = "Недоліки:"
    purchase_labels: tuple[str, ...] = (
        "Продавець:",
        "Серія:",
        "Колір:",
        "Вбудована пам'ять:",
    )


DEFAULT_SHOP = ShopConfig()

UNKNOWN_CATEGORY_URL = "about:unknown"
UNKNOWN_CATEGORY_NAME = "Unknown"
UNKNOWN_TITLE = "Unknown title"
