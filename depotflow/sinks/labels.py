"""Display labels for the columns and captions of a form."""

from collections.abc import Mapping, Sequence

# Column headers and captions familiar to Georgian-speaking branch managers.
GEORGIAN_LABELS = {
    "code": "შიდა კოდი",
    "sku": "შტრიხკოდი",
    "product_name": "დასახელება",
    "category": "კატეგორია",
    "product_type": "ტიპი",
    "priority": "პრიორიტეტულობა",
    "avg_monthly_qty": "საშუალოდ ნავაჭრი",
    "on_hand_cogs": "მარაგი თვითღირ.",
    "on_hand_qty": "მარაგი რაოდენობა",
    "recommended_qty": "რეკომენდირებული რაოდენობა",
    "box_quant": "ყუთში რაოდენობა",
    "available_qty": "ხელმისაწვდომი",
    "requested_qty": "შევსება",
    "updated_qty": "განახლებული",
    "target_share": "რეკომენდაცია",
    "current_share": "არსებული",
    "updated_share": "განახლებული",
    "min_value": "მინ რაოდენობა",
    "max_value": "მაქს ტევადობა",
    "projected_value": "განახლებული ნაშთი",
    "min_fill": "მინ შესავსები",
    "max_fill": "მაქს შესავსები",
    "refusal": "მოთხოვნილი რაოდენობა ნაკლები ან ტოლი უნდა იყოს ხელმისაწვდომ რაოდენობაზე",
}


def get_display_labels(
    columns: Sequence[str], labels: Mapping[str, str] | None
) -> list[str]:
    """Return each column's display label from `labels`, falling back to the column name."""
    return [(labels or {}).get(name, name) for name in columns]
